"""Schemas of the trip tables and the code-label maps of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip line as landed: one row per line of a delivered trip file.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("_c0", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# The exporter's row index column (a blank header in the landed CSV files).
INDEX_COLUMN = "_c0"

# Bronze keeps every raw column except the exporter's index.
BRONZE_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields if f.name != INDEX_COLUMN]

TRIP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("trip_month", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("has_index", T.BooleanType()),
        T.StructField("checksum", T.StringType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Raw name -> silver name for the four renamed columns.
SILVER_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# The twelve raw columns kept by silver, in silver order (raw names).
SILVER_SOURCE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "payment_type",
    "RatecodeID",
    "store_and_fwd_flag",
]

SILVER_COLUMNS = [SILVER_RENAMES.get(c, c) for c in SILVER_SOURCE_COLUMNS]

# Measures that must be strictly positive for a trip to be kept.
POSITIVE_MEASURES = ["trip_distance", "fare_amount", "total_amount", "passenger_count"]

GOLD_COLUMNS = SILVER_COLUMNS + ["pickup_hour", "pickup_day", "pickup_month", "trip_duration"]

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "date_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "ratecode_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "store_and_fwd_flag",
    "trip_duration",
]

WIDE_COLUMNS = [
    "trip_id",
    "day",
    "month",
    "year",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "vendor_name",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration",
    "ratecode_name",
    "payment_type",
]

# Payment-type code labels of the payment dimension; any other code is "Other".
PAYMENT_LABELS = {1: "Cash", 2: "Credit Card", 3: "Dispute", 4: "No Charges"}
PAYMENT_DEFAULT = "Other"

# Technology-provider (vendor) code labels; any other code is "Unknown".
VENDOR_LABELS = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc", 4: "MTData"}
VENDOR_DEFAULT = "Unknown"

# Rate-code labels; 99 and any other code are "Unknown".
RATECODE_LABELS = {
    1: "Standard rate",
    2: "JFK Airport",
    3: "Newark Airport",
    4: "Nassau / Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}
RATECODE_DEFAULT = "Unknown"

# Store-and-forward flag decoding: exact text only; anything else is "Unknown".
FLAG_LABELS = {"N": "NO", "Y": "YES"}
FLAG_DEFAULT = "Unknown"

# Declared schemas of the star tables, as stored in headed text files.
DIM_PAYMENT_SCHEMA = T.StructType(
    [T.StructField("payment_type_id", T.IntegerType()), T.StructField("payment_type", T.StringType())]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)
DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
DIM_VENDOR_SCHEMA = T.StructType(
    [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
)
DIM_RATECODE_SCHEMA = T.StructType(
    [T.StructField("ratecode_id", T.IntegerType()), T.StructField("ratecode_name", T.StringType())]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)
