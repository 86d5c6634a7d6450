"""Repair of failed lookups in the poll log.

A poll whose lookup failed says nothing about its place. The landed feed does: the
snapshots in force when the poll ran show which alerts held at that point, so the
poll is answered from them and added to the log. The failed row stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.text import FAILURE_PREFIXES, NO_ALERTS
from alertlake.functions.time import utc
from alertlake.operators.spatial import match_points
from alertlake.plans.bronze import RUN_TS, good_snapshots
from alertlake.plans.polls import POLL_COLUMNS, dedup_polls
from alertlake.plans.silver import POINT, alert_features, chosen_snapshots, in_force_at, is_active, snapshot_intervals, summarise
from alertlake.session import fresh_path, materialize
from alertlake.sinks.files import write_parquet_append

POLLED = [*POINT, "queried_at"]


def lookup_failed(alerts: Column) -> Column:
    """A summary that is null or holds a failure in place of alerts."""
    failed = alerts.isNull()
    for prefix in FAILURE_PREFIXES:
        failed = failed | alerts.startswith(prefix)
    return failed


def alerts_at(polls: DataFrame, snaps: DataFrame) -> DataFrame:
    """``latitude``, ``longitude``, ``queried_at`` and ``alerts``: what a poll of each
    distinct point and time in ``polls`` finds in the feed. Polls without a point or
    time, or from before the first ok snapshot, have no row.

    Points meet the alerts of the snapshots in force at their time, by snapshot and
    grid cell, so neither side is repeated for every time."""
    asked = polls.select(*POLLED).dropna().distinct()
    last = asked.agg(F.unix_micros(F.max("queried_at"))).first()[0] or 0
    intervals = snapshot_intervals(snaps, F.greatest("fetched_at", F.timestamp_micros(F.lit(last))) + F.expr("INTERVAL 1 DAY"))
    times = asked.select("queried_at").distinct().withColumn("at", F.col("queried_at"))
    force = materialize(in_force_at(intervals, times, "queried_at", "at"), "in-force")
    alerts = alert_features(chosen_snapshots(snaps, force)).where("polygons is not null")
    found = match_points(
        asked.join(force, "queried_at"), alerts, POLLED, ["feed", "pos", "label", "valid_from", "valid_to"], extra_keys=["snapshot_id"]
    ).where(is_active(F.col("queried_at")))
    known = asked.join(force.select("queried_at").distinct(), "queried_at", "left_semi")
    summary = summarise(found, POLLED).drop("n_alerts")
    return known.join(summary, POLLED, "left").select(*POLLED, F.coalesce("alerts", F.lit(NO_ALERTS)).alias("alerts"))


def repair_polls(polls: DataFrame, snaps: DataFrame, poll_log: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Every failed poll of ``polls`` with its text as ``failure`` and the alerts that the
    feed shows, null where it can't tell. Those that it can are added to ``poll_log``,
    landed at ``run_ts``."""
    failed = polls.where(lookup_failed(F.col("alerts"))).withColumnRenamed("alerts", "failure")
    whole = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("queried_at").isNotNull()
    answered = failed.where(whole).join(alerts_at(failed, snaps), POLLED, "left")
    repaired = materialize(answered.unionByName(failed.where(~whole), allowMissingColumns=True), "repaired-polls")
    rows = repaired.where("alerts is not null").withColumn("landed_at", utc(run_ts))
    write_parquet_append(rows.select(*POLL_COLUMNS), poll_log)
    return repaired


def failed_poll_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each failed poll of the table ``location_polls`` once."""
    repaired = repair_polls(dedup_polls(spark, data_dir), good_snapshots(spark, data_dir), fresh_path(spark, "poll-log"))
    return repaired.select("location_id", *POLLED, "failure", "alerts")
