"""Byte-level BPE: texts to token ids and back, with the ranks of a public vocabulary.

A pre-token is merged with a queue of ranks. Every rank has a bucket of the positions where its pair
begins; a bitmap of three levels marks the buckets in use, so that the lowest rank is found by three
find-first-set steps however long the pre-token is. Merging two neighbours makes older entries of the
buckets stale; they are skipped when they come up. A megabyte without a space takes time in proportion
to its length, where a search for the best pair after each merge would take its square.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from array import array
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.llm import arrays

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of these characters alone are split by the standard library, which is several times faster and agrees on them.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN = re.compile(rf"[\t-\r -~{_LATIN}]*")
_PLAIN_PATTERN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+")
#: Pre-tokens whose ids a worker keeps, and the longest that it keeps (in characters).
KEPT_PIECES = 500_000
KEPT_LENGTH = 48


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank file's tokens: one base64 token and its rank a line. Any path that Spark can read, or a local one of the driver."""
    if "://" not in path:
        path = f"file://{path}"
    with_spaces = (r.value.split() for r in spark.read.text(path).collect()) if not path.startswith("file://") else map(str.split, open(path[7:]))
    return {base64.b64decode(token): int(rank) for token, rank in with_spaces}


def splitter() -> Callable[[str], list[str]]:
    """Function from a text to its pre-tokens."""
    general = regex.compile(PATTERN).findall
    return lambda text: _PLAIN_PATTERN.findall(text) if _PLAIN.fullmatch(text) else general(text)


class Merger:
    """Merges pre-tokens by a vocabulary's ranks. The queue's bitmaps and buckets are empty between pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        top = max(ranks.values(), default=0)
        self.leaves = [0] * ((top >> 6) + 1)
        self.middle = [0] * ((top >> 12) + 1)
        self.buckets: dict[int, list[int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: again and again the lowest rank, leftmost first."""
        ranks, leaves, middle, buckets = self.ranks, self.leaves, self.middle, self.buckets
        if piece in ranks:
            return [ranks[piece]]
        n, upper, find = len(piece), 0, ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [find(piece[i:i + 2], -1) for i in range(n - 1)] + [-1]
        fresh = range(n - 1)
        while True:
            for i in fresh:
                rank = pair[i]
                if rank < 0:
                    continue
                if rank in buckets:
                    heapq.heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    leaves[rank >> 6] |= 1 << (rank & 63)
                    middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                    upper |= 1 << (rank >> 12)
            while upper:
                a = (upper & -upper).bit_length() - 1
                word = middle[a]
                b = (a << 6) + (word & -word).bit_length() - 1
                word = leaves[b]
                rank = (b << 6) + (word & -word).bit_length() - 1
                bucket = buckets[rank]
                i = heapq.heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    leaves[b] = word = word & (word - 1)
                    if not word:
                        middle[a] = word = middle[a] & (middle[a] - 1)
                        if not word:
                            upper &= upper - 1
                if pair[i] == rank:
                    break
            else:
                break
            gone = after[i]
            pair[gone] = -1
            after[i] = j = after[gone]
            left = before[i]
            if j < n:
                before[j] = i
                pair[i] = find(piece[i:after[j]], -1)
            else:
                pair[i] = -1
            if left >= 0:
                pair[left] = find(piece[left:j], -1)
                fresh = (left, i)
            else:
                fresh = (i,)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:after[i]]])
            i = after[i]
        return out


class _Pieces(dict):
    """Pre-token to its ids as 32-bit integers; short ones are kept."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self.merge = Merger(ranks).merge

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _encoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to arrays of ids."""
    ids_of, split = _Pieces(ranks).__getitem__, splitter()

    def run(texts: pa.Array) -> pa.Array:
        coded, ends = bytearray(), [0]
        for x in texts:
            coded += b"".join(map(ids_of, split(x.as_py() or "")))
            ends.append(len(coded) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(coded, np.int32)))

    return run


def _decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    """Function from arrays of ids to bytes."""
    token = {rank: token for token, rank in ranks.items()}.__getitem__

    def run(ids: pa.Array) -> pa.Array:
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([b"".join(map(token, flat[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return run


@functools.lru_cache(maxsize=1)
def _coders(shared: Broadcast) -> tuple[Callable[[pa.Array], pa.Array], Callable[[pa.Array], pa.Array]]:
    """Encoder and decoder of a worker process. Later tasks of the process use them again, with the pre-tokens that they know."""
    return _encoder(shared.value), _decoder(shared.value)


def _text(df: DataFrame, text: str) -> Column | str:
    return text if text in df.columns and df.schema[text].dataType == StringType() else F.col(text).cast("string")


def encode(df: DataFrame, ranks: Mapping[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as an array of integers. Null and empty texts have no tokens; there are no special tokens."""
    shared = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def run(texts: pa.Array) -> list:
        return [_coders(shared)[0](texts)]

    return arrays.with_columns(df, [_text(df, text)], pa.schema([(ids, pa.list_(pa.int32()))]), run)


def decode(df: DataFrame, ranks: Mapping[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for. Null: empty. An id outside the vocabulary is an error."""
    shared = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def run(column: pa.Array) -> list:
        return [_coders(shared)[1](column)]

    return arrays.with_columns(df, [ids], pa.schema([(decoded, pa.binary())]), run)


def round_trip(df: DataFrame, ranks: Mapping[bytes, int], text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add what `encode` adds and what `decode` makes of those ids, in one pass: a text is sent to one Python worker, not to two."""
    shared = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def run(texts: pa.Array) -> list:
        encoded, decoded_from = _coders(shared)
        coded = encoded(texts)
        return [coded, decoded_from(coded)]

    return arrays.with_columns(df, [_text(df, text)], pa.schema([(ids, pa.list_(pa.int32())), (decoded, pa.binary())]), run)
