"""Column maps, declared table layouts and code lists of the trip warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = "decimal(18,3)"
TS = "timestamp_ntz"

# Money columns of the staged trips, in staged order (green carries ehail_fee).
YELLOW_MONEY = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]
GREEN_MONEY = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]

# Raw-to-staged renames shared by both taxi feeds; times are renamed per feed.
RAW_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}
PICKUP_COLUMN = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"green": "lpep_dropoff_datetime", "yellow": "tpep_dropoff_datetime", "fhv": "dropOff_datetime"}

# Staged yellow layout (17 columns).
STAGED_YELLOW_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "payment_type",
]

# Staged green layout (19 columns).
STAGED_GREEN_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
]

# Both services stacked (20 columns).
UNIONED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "service_type",
]

# One trip per vendor, pickup time, pickup zone and service, in key order.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Keyed, deduplicated trips (22 columns).
CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

# The declared trip fact: 27 names and types, in contract order.
FACT_CONTRACT = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("dropoff_borough", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DecimalType(18, 3)),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("trip_duration_minutes", T.LongType()),
    T.StructField("fare_amount", T.DecimalType(18, 3)),
    T.StructField("extra", T.DecimalType(18, 3)),
    T.StructField("mta_tax", T.DecimalType(18, 3)),
    T.StructField("tip_amount", T.DecimalType(18, 3)),
    T.StructField("tolls_amount", T.DecimalType(18, 3)),
    T.StructField("ehail_fee", T.DecimalType(18, 3)),
    T.StructField("improvement_surcharge", T.DecimalType(18, 3)),
    T.StructField("total_amount", T.DecimalType(18, 3)),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("payment_type_description", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT_CONTRACT.fields]

# Money columns summed by the monthly revenue rollup, with their output suffix.
REVENUE_SUMS = [
    ("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
    ("ehail_fee", "ehail_fee"), ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
]

SERVICES = ("Green", "Yellow")

# Documented code lists of the staged trips.
ACCEPTED_CODES = {
    "vendor_id": [1, 2, 4],
    "rate_code_id": [1, 2, 3, 4, 5, 6],
    "payment_type": [1, 2, 3, 4, 5, 6],
    "trip_type": [1, 2],
    "store_and_fwd_flag": ["Y", "N"],
}

# Service zones that mark an airport.
AIRPORT_SERVICE_ZONES = ["Airports", "AIR"]

# Normalized interval-pipeline layout (8 columns) and its staged form (7).
INGESTED_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
    "fare_amount", "payment_type", "taxi_type", "month",
]
INTERVAL_KEY = [
    "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
    "fare_amount",
]
INTERVAL_STAGED_COLUMNS = INTERVAL_KEY + ["taxi_type", "payment_type_name"]
REPORT_COLUMNS = ["trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare"]

# Raw column names the interval ingestion reads from each service's file.
INGEST_SOURCE_COLUMNS = {
    "green": {
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "fare_amount": "fare_amount",
        "payment_type": "payment_type",
    },
    "yellow": {
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "fare_amount": "fare_amount",
        "payment_type": "payment_type",
    },
}

# Declared types of the yellow CSV feed, bound by column name.
YELLOW_CSV_TYPES = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": TS,
    "tpep_dropoff_datetime": TS,
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
