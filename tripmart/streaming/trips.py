"""Structured Streaming versions of the trip ingestion and trip-table jobs.

All three read files as they land in a folder (one sub-folder per feed,
since each feed has its own schema) and keep their progress in a checkpoint
folder, so a stopped query resumes where it left off:

* ``ingest_stream`` appends normalized rows to a Parquet table through the
  exactly-once file sink; a file is read once, even if it lands again;
* ``clean_trips_stream`` keeps one row per trip key in a table partitioned
  by pickup month; each micro-batch merges into the partitions it touches,
  so the earliest dropoff wins whatever the arrival order;
* ``daily_counts_stream`` keeps running counts and exact fare sums per
  pickup date and service in the aggregation state (no watermark, so late
  rows still update their day) and republishes the small result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas as S
from tripmart.functions import columns as C
from tripmart.operators import relational as R
from tripmart.plans import interval as IV
from tripmart.plans import warehouse as WH
from tripmart.sources import tables as TB


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    # Monthly files may land again, or with old dates, long after the newest one: no file is forgotten or passed over for its age.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
            .parquet(folder))


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(spark: SparkSession, landing: dict[str, str], schemas: dict[str, T.StructType], table: str,
                  checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append every landed file's rows, normalized to the eight ingestion columns, to ``table``.

    ``landing`` maps a service to the folder its files land in. The file
    source remembers every file it has read, and the file sink commits each
    batch once, so a restart neither loses nor repeats rows.
    """
    parts = [IV.normalize_trips(_file_stream(spark, folder, schemas[svc], files_per_batch), svc)
             for svc, folder in landing.items()]
    rows = R.concat_batches(parts)
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").option("path", table))
    return _run(writer, available_now)


def _merge_trips(spark: SparkSession, table: str, batch: DataFrame) -> None:
    # The micro-batch is read twice (its months, then the merge); keep it
    # rather than re-reading its files. A lost copy is re-read from them.
    batch = batch.persist()
    try:
        _merge_batch(spark, table, batch)
    finally:
        batch.unpersist()


def _merge_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    part = "pickup_month"
    best = WH.dedup_earliest_dropoff(batch)
    best = best.withColumn(part, C.month_start("pickup_datetime"))
    touched = TB.touched_partitions(best, [part])
    if not touched:
        return
    if TB.table_exists(spark, table):
        stored = TB.read_table(spark, table).drop("trip_id", "payment_type_description")
        stored = stored.where(TB.in_partitions(stored, [part], touched))
        both = stored.unionByName(best.select(*stored.columns))
        best = WH.dedup_earliest_dropoff(both.drop(part)).withColumn(part, C.month_start("pickup_datetime"))
    keyed = best.withColumn("trip_id", C.surrogate_key(*S.TRIP_KEY))
    TB.rewrite_partitions(spark, table, keyed, [part], touched)


def clean_trips_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the clean trips of every staged row that has arrived.

    Rows arrive in the unioned staged layout. Each micro-batch is reduced to
    one row per trip key, then merged with the stored rows of the pickup
    months it touches under the same order as the batch job (earliest
    dropoff, then every other column), so arrival order does not matter and
    a replayed batch changes nothing. Read the result with ``clean_trips_table``.
    """
    stream = _file_stream(spark, landing, UNIONED_SCHEMA, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _id: _merge_trips(spark, table, df)))
    return _run(writer, available_now)


def clean_trips_table(spark: SparkSession, table: str, payment_types: DataFrame) -> DataFrame:
    """The stored deduplicated rows as clean trips (payment code defaulted and described)."""
    stored = TB.read_table(spark, table).drop("pickup_month")
    return WH.with_payment_description(stored, payment_types).select(*S.CLEAN_COLUMNS)


def _unioned_schema() -> T.StructType:
    types = {
        "vendor_id": T.IntegerType(), "rate_code_id": T.IntegerType(), "pickup_location_id": T.IntegerType(),
        "dropoff_location_id": T.IntegerType(), "pickup_datetime": T.TimestampNTZType(),
        "dropoff_datetime": T.TimestampNTZType(), "store_and_fwd_flag": T.StringType(),
        "passenger_count": T.IntegerType(), "trip_type": T.IntegerType(), "payment_type": T.IntegerType(),
        "service_type": T.StringType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.DecimalType(18, 3))) for c in S.UNIONED_COLUMNS])


UNIONED_SCHEMA = _unioned_schema()


def daily_counts_stream(spark: SparkSession, landing: dict[str, str], schemas: dict[str, T.StructType],
                        table: str, checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Running trips and exact fare per pickup date and service, republished after every batch.

    The aggregation state holds one row per day and service, so it grows
    with the calendar, not with the trips.
    """
    parts = []
    for svc, folder in landing.items():
        pickup = S.PICKUP_COLUMN[svc]
        rows = _file_stream(spark, folder, schemas[svc], files_per_batch)
        parts.append(rows.where(F.col(pickup).isNotNull()).select(
            C.calendar_date(pickup).alias("trip_date"), F.lit(svc).alias("service"),
            F.col("fare_amount").cast("decimal(28,10)").alias("fare")))
    counts = R.concat_batches(parts).groupBy("trip_date", "service").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare"))
    counts = counts.select("trip_date", "service", "trips", F.col("fare").cast("decimal(38,3)").alias("fare"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _id: TB.replace_table(spark, df, table)))
    return _run(writer, available_now)


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has processed what is available and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream failed: {q.exception()}")
