"""Alert identity, event time, hour partitions, storage keys and the ingest
envelope, all as native column expressions over unnested features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.hashing import content_hash
from alertlake.functions.text import safe_id
from alertlake.functions.time import download_stamp, hour_parts, wall_clock
from alertlake.sources.feed import lacks_id, prop_string, prop_text

TIME_FIELDS = ("effective", "onset", "sent")
METADATA_COLUMNS = ["download_timestamp", "alert_id", "alert_year", "alert_month", "alert_day", "alert_hour"]
RECORD_PREFIX = "weather-alerts"


def _ntz(ts: dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_alert_id(df: DataFrame) -> DataFrame:
    """``alert_id``: properties.id as text when present, non-null and not
    empty; otherwise the 16-hex content id of the whole feature, numbers as
    written. It is there already as ``content_id``, or taken from ``text``."""
    missing = lacks_id(F.col("feature"))
    hashed = F.col("content_id") if "content_id" in df.columns else content_hash(F.when(missing, F.col("text")))
    return df.withColumn("id_from_content", missing).withColumn(
        "alert_id", F.when(missing, hashed).otherwise(prop_text("id"))
    )


def with_event_time(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``event_time``: the first of effective, onset, sent that parses as a
    wall-clock time, else the run clock; ``time_source`` names the field."""
    parsed = [wall_clock(prop_string(f)) for f in TIME_FIELDS]
    source = F.lit("clock")
    for f, p in reversed(list(zip(TIME_FIELDS, parsed))):
        source = F.when(p.isNotNull(), F.lit(f)).otherwise(source)
    return df.withColumn("event_time", F.coalesce(*parsed, _ntz(run_ts))).withColumn("time_source", source)


def with_partitions(df: DataFrame) -> DataFrame:
    return df.select("*", *hour_parts(F.col("event_time")))


def object_key_expr() -> Column:
    return F.concat(
        F.lit(RECORD_PREFIX + "/"),
        F.col("alert_year"), F.lit("/"), F.col("alert_month"), F.lit("/"),
        F.col("alert_day"), F.lit("/"), F.col("alert_hour"), F.lit("/alert_"),
        safe_id(F.col("alert_id")), F.lit(".json"),
    )


def batch_key_expr() -> Column:
    ts = F.col("fetched_at")
    return F.concat(
        F.lit(RECORD_PREFIX + "/batch/"),
        F.date_format(ts, "yyyy/MM/dd/HH"),
        F.lit("/alerts_batch_"),
        F.date_format(ts, "yyyyMMdd_HHmmss"),
        F.lit(".ndjson"),
    )


def with_identity(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """All identity columns: alert_id, id_from_content, event_time,
    time_source, the four hour partitions, object_key and download_timestamp."""
    out = with_partitions(with_event_time(with_alert_id(df), run_ts))
    return out.withColumn("object_key", object_key_expr()).withColumn(
        "download_timestamp", download_stamp(F.col("fetched_at"))
    )
