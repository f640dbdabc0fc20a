"""Export of a trip table to a relational database through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_ROWS = 100_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = DEFAULT_BATCH_ROWS, partitions: int | None = None) -> None:
    """Drop and recreate ``table`` from the frame's schema, then insert every row in batches.

    Each task opens its own connection and inserts its rows ``batch_size`` at
    a time, so the driver never holds the data; ``partitions`` caps the
    number of concurrent connections the database sees.
    """
    out = df if partitions is None else df.coalesce(partitions)
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    opts["truncate"] = "false"
    out.write.mode("overwrite").jdbc(url, table, properties=opts)


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The table read back, times as zone-less timestamps."""
    opts = dict(properties or {})
    opts["preferTimestampNTZ"] = "true"
    return spark.read.jdbc(url, table, properties=opts)
