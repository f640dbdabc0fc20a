"""WARC archives: pages written as response and revisit records, and archives read back into payloads.

Spark writes the archives as gzip files, one or more for each task. Payloads are sent in chunked transfer framing,
and a record longer than a segment goes on in continuation records. Reading puts the segments of a record
together by their origin, wherever they lie, checks the total length, and takes off the framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import arrays

END = "\r\n"
#: Characters in a chunk of a payload and in a segment of a record; records in a file.
CHUNK, SEGMENT, FILE_RECORDS = 8192, 32768, 20_000

_RECORDS = ("origin string, segment long, total long, page_id long, record_type string, refers_to long, "
            "payload_digest string, url string, block binary")


def _pieces(text: Column, size: int) -> Column:
    """A text in pieces of `size` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def _base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five bytes at a time are eight digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(fields: list[tuple[str, Column | str]]) -> Column:
    """A WARC header; fields whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(END)) for name, value in fields]
    return F.concat(F.lit("WARC/1.1" + END), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(END))


def _urn(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each page (page_id, url, html) into a new folder.

    Among pages with equal payloads of `least_bytes` or more, that with the smallest page_id is the response and the others
    revisit it; repeated rows of that id are responses too. A null html is an empty payload. Null ids revisit the others' page.
    """
    own = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumns({"size": F.octet_length("html"), "digest": _base32_sha1(F.col("html"))})
    repeated = (own.select("digest", "page_id", "size").where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = own.join(repeated, "digest", "left").withColumn("revisits", F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
    chunked = F.concat(F.array_join(F.transform(_pieces(F.col("html"), CHUNK), lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(END), c, F.lit(END))), ""),
                       F.lit("0" + END + END))
    http = "HTTP/1.1 200 OK" + END + "Content-Type: text/html; charset=utf-8" + END
    block = (F.when(F.col("revisits"), F.concat(F.lit(http + "Content-Length: "), F.col("size"), F.lit(END + END)))
             .otherwise(F.concat(F.lit(http + "Transfer-Encoding: chunked" + END + END), chunked)))
    parts = marked.withColumns({"id": F.concat(F.expr("substring(uuid(), 1, 36)"), F.lit("")), "block": block})
    parts = parts.select("page_id", "url", "digest", "first", "revisits", "id", F.octet_length("block").alias("total"), _pieces(F.col("block"), SEGMENT).alias("parts"))
    parts = parts.select("*", F.posexplode("parts").alias("at", "part")).withColumn("several", F.size("parts") > 1)
    named = F.regexp_replace(_urn(F.col("page_id"), F.col("digest")), ">$", F.concat(F.lit("#"), F.col("id"), F.lit(">")))
    begins, several = F.col("at") == 0, F.col("several")
    record = F.concat(_header([
        ("WARC-Type", F.when(~begins, "continuation").when(F.col("revisits"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(begins, named).otherwise(F.regexp_replace(named, ">$", F.concat(F.lit("-"), F.col("at"), F.lit(">"))))),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Page-ID", F.col("page_id")),
        ("WARC-Payload-Digest", F.when(begins, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Profile", F.when(F.col("revisits"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("revisits"), _urn(F.col("first"), F.col("digest")))),
        ("WARC-Segment-Number", F.when(several, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~begins, named)),
        ("WARC-Segment-Total-Length", F.when(several & (F.col("at") == F.size("parts") - 1), F.col("total"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("part")),
    ]), F.col("part"))
    (parts.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def _records(content: bytes) -> Iterator[tuple]:
    """The response, revisit and continuation records of one archive."""
    with gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at {line[:40]!r}")
            fields: dict[str, str] = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8").partition(":")
                fields[name.strip().lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            kind, number = fields["warc-type"], fields.get("warc-segment-number")
            if kind in ("response", "revisit", "continuation"):
                page, total = fields.get("warc-page-id"), fields.get("warc-segment-total-length")
                # Archives from elsewhere name records by other URNs and have no page ids.
                refers = re.match(r"<urn:page:(-?\d+)", fields.get("warc-refers-to", ""))
                yield (fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(number) if number else None, int(total) if total else None,
                       int(page) if page else None, kind, int(refers[1]) if refers else None, fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                       fields.get("warc-target-uri"), block)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _RECORDS.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows: list[tuple] = []
            size = 0
            for row in _records(content.as_py()):
                rows.append(row)
                size += len(row[-1])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def payload(block: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP response without its transfer framing, and its length as stated or found."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if b"chunked" in fields.get(b"transfer-encoding", b""):
        parts, at = [], 0
        while True:
            end = body.index(b"\r\n", at)
            size = int(body[at:end].split(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2:end + 2 + size])
            at = end + size + 4
        body = b"".join(parts)
    return body, len(body) or int(fields.get(b"content-length", b"0"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives: page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest.

    For a revisit the payload is empty, and length and digest are those of the page it refers to. A record whose segments do
    not add up to its total length is an error. Archives that `write` hasn't made can be read too; their records have no page ids.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read_files, _RECORDS)
    whole = records.where("segment IS NULL").select("page_id", "record_type", "refers_to", "payload_digest", "url", F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total"))
    begins = F.when(F.col("segment") == 1, F.struct("page_id", "record_type", "refers_to", "payload_digest", "url"))
    joined = (records.where("segment IS NOT NULL").groupBy("origin")
              .agg(F.max(begins).alias("head"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("all"), F.max("total").alias("total"))
              .select("head.*", F.col("all.block").alias("blocks"), F.coalesce("total", F.lit(-1)).cast("long").alias("total")))
    added = pa.schema([("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def run(blocks: pa.Array, totals: pa.Array, kinds: pa.Array, stated: pa.Array) -> list:
        out: list[tuple] = []
        for parts, total, kind, digest in zip(blocks.to_pylist(), totals.to_pylist(), kinds.to_pylist(), stated.to_pylist()):
            block = b"".join(parts)
            if total is not None and total != len(block):
                raise ValueError(f"a record of {total} bytes has segments of {len(block)} bytes")
            body, size = payload(block)
            out.append((body, size, digest if kind == "revisit" else base64.b32encode(hashlib.sha1(body).digest()).decode()))
        return list(zip(*out)) if out else [[], [], []]

    rows = whole.unionByName(joined)
    return arrays.with_columns(rows, [F.col(c) for c in ("blocks", "total", "record_type", "payload_digest")], added, run).drop("blocks", "total")
