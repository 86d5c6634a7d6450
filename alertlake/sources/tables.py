"""Declared schemas and scans of the input tables.

Every reader takes the folder (or file) to read as an argument and applies a
declared schema, so a column that drifts in type fails loudly instead of being
silently re-inferred, and Parquet scans prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SNAPSHOTS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("feed", StringType()),
        StructField("poller", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

LOCATION_FIELDS = [
    StructField("location_id", LongType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("postal_code", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("population", LongType()),
]
LOCATIONS = StructType(LOCATION_FIELDS)
LOCATION_COLUMNS = [f.name for f in LOCATION_FIELDS]

LOCATION_POLLS = StructType(
    LOCATION_FIELDS
    + [
        StructField("alerts", StringType()),
        StructField("queried_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

POINT_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("requested_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("status", IntegerType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)

STORED_OBJECTS = StructType(
    [
        StructField("object_key", StringType()),
        StructField("size_bytes", LongType()),
        StructField("last_modified", TimestampType()),
    ]
)

SCHEMAS = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "locations": LOCATIONS,
    "location_polls": LOCATION_POLLS,
    "point_responses": POINT_RESPONSES,
    "stored_objects": STORED_OBJECTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan of a whole directory, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
