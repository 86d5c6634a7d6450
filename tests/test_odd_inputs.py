"""Faulty or unusual inputs of single jobs, on rows made up for the tests."""

import datetime as dt
import hashlib
import time

from pyspark.sql import functions as F

from alertlake.functions.time import strict_instant, utc
from alertlake.plans import silver
from alertlake.sources.feed import is_array, is_object, vkind
from alertlake.sources.tables import FEED_SNAPSHOTS, LOCATIONS


def _snapshots(spark, folder, bodies):
    at = dt.datetime(2025, 4, 15, 6, tzinfo=dt.timezone.utc)
    rows = [(i, "f", "p", at + dt.timedelta(minutes=i), at, 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, FEED_SNAPSHOTS).write.mode("overwrite").parquet(f"{folder}/feed_snapshots.parquet")
    spark.createDataFrame([], LOCATIONS).write.mode("overwrite").parquet(f"{folder}/locations.parquet")
    return str(folder)


def test_an_alert_without_geometry_has_none(spark, tmp_path):
    body = '{"features": [{"properties": {"id": "a", "sent": "2025-04-15T00:00:00Z"}}]}'
    assert [r.has_geometry for r in silver.active_alert_rows(spark, _snapshots(spark, tmp_path, [body])).collect()] == [False]


def test_a_response_without_status_is_a_failure(spark):
    rows = [("ok", None, None, '{"features": []}'), ("http_error", None, None, None), ("ok", 200, None, '{"features": []}')]
    df = spark.createDataFrame(rows, "kind string, status int, reason string, body string")
    got = [r[0] for r in df.select(silver.response_text(*map(F.col, df.columns))).collect()]
    assert got == ["Error: HTTP None", "HTTPError: None None", "No alerts"]


def test_moments_are_utc_whatever_the_machine_zone(spark, monkeypatch):
    moment = dt.datetime(2025, 4, 15, 12)
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        got = spark.range(1).select(utc(moment).cast("string"), utc(moment.replace(tzinfo=dt.timezone.utc)).cast("string")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(got) == ("2025-04-15 12:00:00", "2025-04-15 12:00:00")


def test_an_instant_ends_with_its_zone(spark):
    rows = spark.createDataFrame([("2025-04-15T00:00:00Z",), ("2025-04-15T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(strict_instant(F.col("t"))).collect()] == [False, True]


def test_shallow_kinds_agree_with_the_schema(spark):
    texts = ["{}", '{"a": {"b": 1}}', "[]", '[1, {"a": 2}, [3], null]', '"x"', "1", "1.5", "1e300", "true", "null", None]
    values = spark.createDataFrame([(x,) for x in texts], "text string").select(F.try_parse_json("text").alias("v"))
    rows = values.select(vkind(F.col("v")), is_object(F.col("v")), is_array(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["object"] * 2 + ["array"] * 2 + ["string"] + ["number"] * 3 + ["boolean", "null", None]
    assert all((r[1], r[2]) == (r[0] == "object", r[0] == "array") for r in rows)
