"""Small hand-built raw rows for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

GREEN_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()), T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()), T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.StringType()), T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()), T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()), T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()), T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()), T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("payment_type", T.StringType()),
    T.StructField("trip_type", T.StringType()), T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("filename", T.StringType()),
])

YELLOW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()), T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()), T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()), T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()), T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()), T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()), T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()), T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("filename", T.StringType()),
])

ZONES_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
PAYMENT_TYPES_SCHEMA = "payment_type bigint, description string"
PAYMENTS_SCHEMA = "payment_type_id bigint, payment_type_name string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def green(pickup, dropoff, vendor=2, pu=1, do=2, fare=10.0, payment="1", rate="1", trip_type="1",
          ehail=None, passengers=1.0, filename="green_tripdata_2019-01.csv.gz"):
    p = ts(pickup) if pickup else None
    d = ts(dropoff) if dropoff else None
    return (vendor, p, d, "N", rate, pu, do, passengers, 1.5, fare, 0.5, 0.5, 1.0, 0.0, ehail, 0.3,
            fare + 2.3, payment, trip_type, 0.0, filename)


def yellow(pickup, dropoff, vendor=1, pu=1, do=2, fare=10.0, payment=1, rate=1, passengers=1,
           filename="yellow_tripdata_2019-01.csv"):
    p = ts(pickup) if pickup else None
    d = ts(dropoff) if dropoff else None
    return (vendor, p, d, passengers, 1.5, rate, "N", pu, do, payment, fare, 0.5, 0.5, 1.0, 0.0, 0.3,
            fare + 2.3, 2.5, filename)


def zones(spark):
    return spark.createDataFrame([
        (1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay", "Boro Zone"),
        (3, "Bronx", "Allerton", "Boro Zone"), (132, "Queens", "JFK Airport", "Airports"),
        (264, "Unknown", "NV", None), (265, "Unknown", None, "N/A"),
        (266, "Queens", "Unknown Zone", "Boro Zone"),
    ], ZONES_SCHEMA)


def payment_types(spark):
    return spark.createDataFrame([(1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"),
                                  (5, "Unknown"), (6, "Voided trip")], PAYMENT_TYPES_SCHEMA)


def payments(spark):
    return spark.createDataFrame([(0, "flex_fare"), (1, "credit_card"), (2, "cash"), (3, "no_charge"),
                                  (4, "dispute"), (5, "unknown"), (6, "voided_trip")], PAYMENTS_SCHEMA)


def counted_rows(spark, rows, schema):
    """The rows as a DataFrame that can't be derived without being counted, and the counter."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(count), schema), read
