"""Poll logs whose runs each inferred a schema of their own.

A run that infers types from its location list may write postal codes as
numbers, which costs them their leading zeros, or leave out a column that its
list lacked. Such runs are read as one log with the declared columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from alertlake.sources.tables import LOCATION_POLLS

POSTAL_DIGITS = 5
POLL_FIELDS = [f for f in LOCATION_POLLS.fields if f.name != "landed_at"]


def _declared(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(field.name)
    if field.name == "postal_code" and isinstance(df.schema[field.name].dataType, NumericType):
        digits = value.cast("long").cast("string")
        value = F.lpad(digits, F.greatest(F.length(digits), F.lit(POSTAL_DIGITS)), F.lit("0"))
    return value.cast(field.dataType).alias(field.name)


def read_poll_runs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of all runs, whose Parquet folders ``paths`` names, repeats included.

    A column that a run lacks is null, others are ignored, and a value that doesn't fit its
    declared type ends the job. Runs with equal schemas share a scan, and only one
    file of each is opened to learn its schema."""
    if not paths:
        raise ValueError("name at least one run")
    alike: dict[str, list[str]] = {}
    for path in paths:
        alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    scans = [spark.read.parquet(*same) for same in alike.values()]
    return reduce(DataFrame.unionByName, [scan.select(*(_declared(scan, f) for f in POLL_FIELDS)) for scan in scans])
