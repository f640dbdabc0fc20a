"""Texts of Arrow batches as flat numpy arrays: tokens, their hashes and the document each is in.

Python workers get documents in Arrow batches. Working on the bytes of many documents at once
costs a few nanoseconds a byte; a loop over words costs a hundred times that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

#: Temporary arrays of this many 8-byte values stay in a core's cache.
SLICE_BYTES = 1 << 17
#: Bytes of a batch that are worked on and given back at a time.
PART_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte classes; class 0 separates tokens, and a token is a run of bytes of one class.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
LINES = np.ones(256, np.uint8)
LINES[10] = 0


@dataclass
class Texts:
    """Neighbouring documents of a batch: their UTF-8 bytes end to end; document i spans offsets[i] to offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one for each byte) per document."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Tokens:
    """Tokens of some documents in text order: byte range, 64-bit hash and document index."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    docs: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of documents of about `limit` bytes; a longer document is a run of its own. Null: empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, width)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        end = min(end, len(column))
        yield Texts(begin, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
        begin = end


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def looked_up(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The entry of a table of 256 bytes for every byte."""
    return np.frombuffer(data.tobytes().translate(table.astype(np.uint8).tobytes()), np.uint8)


def tokens(texts: Texts, classes: np.ndarray = WORDS, kind: np.ndarray | None = None) -> Tokens:
    """Runs of bytes of one non-zero class; none reaches over a document's end. `kind` gives the class of each byte itself."""
    kind = looked_up(texts.data, classes) if kind is None else kind
    n = len(kind)
    change = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[texts.offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    power, inverse = _power_tables(n)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((texts.data + np.uint64(1)) * power[:n], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * inverse[starts])
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    return Tokens(starts, ends, hashes, np.repeat(np.arange(len(counts)), counts))


def windows(found: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n consecutive tokens of one document, and the index of its first token."""
    count = len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(count, np.uint64)
    for i in range(n):
        joined = mix(joined * np.uint64(_BASE) + found.hashes[i:i + count])
    same = np.flatnonzero(found.docs[:count] == found.docs[n - 1:])
    return joined[same], same


def with_columns(df: DataFrame, inputs: list[Column | str], added: pa.Schema, compute: Callable[..., list], drop: Sequence[str] = ()) -> DataFrame:
    """The rows of `df` and the columns that `compute` makes from Arrow arrays of `inputs`; columns of the same names are replaced.

    An input given by name is sent to the Python workers once, beside the columns that stay. `drop` names columns that aren't returned.
    `compute` gets rows of about PART_BYTES at a time, so that a worker's memory doesn't grow with the length of the texts in a batch.
    """
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [c for c in df.columns if c.lower() not in gone]
    sent: list[Column] = [df[f"`{c}`"] for c in kept]
    places = []
    for c in inputs:
        if isinstance(c, str) and c in kept:
            places.append(kept.index(c))
        else:
            places.append(len(sent))
            sent.append((df[f"`{c}`"] if isinstance(c, str) else c).alias(f"_input_{len(sent)}"))
    schema = StructType([df.schema[c] for c in kept] + from_arrow_schema(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                made = compute(*(part.column(i) for i in places))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(m if isinstance(m, pa.Array) else pa.array(m, f.type) for m, f in zip(made, added))],
                    names=[*kept, *added.names])

    return df.select(*sent).mapInArrow(run, schema)
