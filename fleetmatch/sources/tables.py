"""Declared schemas of the input tables and their Parquet readers.

Readers take the folder holding ``<table>.parquet`` as an argument and always
apply the declared schema, so a file that lacks an optional column still
yields a typed NULL column, and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.ArrayType(T.DoubleType())

DRIVERS = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", POINT),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("traffic_zone", T.StringType()),
    ]
)

RIDERS = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("location", POINT),
        T.StructField("preferred_vehicle", T.StringType()),
        T.StructField("urgency", T.StringType()),
    ]
)

RIDE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("rider_id", T.LongType()),
        T.StructField("location", POINT),
        T.StructField("preferred_vehicle", T.StringType()),
        T.StructField("urgency", T.StringType()),
    ]
)

UPLOAD_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

_WEIGHTS = T.StructType(
    [
        T.StructField("low", T.DoubleType()),
        T.StructField("medium", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
    ]
)

SCORING_PROFILES = T.StructType(
    [
        T.StructField("profile_name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("max_distance_km", T.DoubleType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("vehicle_match_bonus", T.DoubleType()),
        T.StructField("max_rating_bonus", T.DoubleType()),
        T.StructField("traffic_weights", _WEIGHTS),
        T.StructField("urgency_weights", _WEIGHTS),
    ]
)

SCHEMAS = {
    "drivers": DRIVERS,
    "riders": RIDERS,
    "metro_drivers": DRIVERS,
    "metro_riders": RIDERS,
    "ride_requests": RIDE_REQUESTS,
    "upload_documents": UPLOAD_DOCUMENTS,
    "scoring_profiles": SCORING_PROFILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drivers")


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riders")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_requests")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded documents. Records in them may repeat a key; this sets the session to keep its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, data_dir, "upload_documents")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_profiles")
