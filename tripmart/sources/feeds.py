"""Access to the stored trip feeds and lookup seeds of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_FEEDS = ("green_tripdata", "yellow_tripdata", "fhv_tripdata")
SEEDS = ("taxi_zone_lookup", "payment_type_lookup", "payment_lookup")

# Feed table of each service, as named in the interval pipeline.
SERVICE_FEEDS = {"green": "green_tripdata", "yellow": "yellow_tripdata", "fhv": "fhv_tripdata"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of ``root``, read lazily so filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Feeds:
    """Lazy handles on the raw feeds and seeds stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRIP_FEEDS or name in SEEDS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def service(self, service: str) -> DataFrame:
        if service not in SERVICE_FEEDS:
            raise ValueError(f"unknown service {service!r}; expected one of {sorted(SERVICE_FEEDS)}")
        return read_table(self.spark, self.root, SERVICE_FEEDS[service])
