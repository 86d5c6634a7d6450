"""Bronze ingest: landed feed snapshots to flat alert records in the raw store.

Plan: scan snapshots (declared schema) -> drop copy rows -> classify -> unnest
features -> quarantine bad items -> identity, event time, hour partitions,
storage key -> first occurrence per key (a hash aggregate, safe under hot
keys) -> anti join with the keys the store already holds -> write new records
partitioned by alert hour, and report counts per snapshot.

Every snapshot of one job is treated as its own run in fetch order; the
store grows run by run, which is exactly "first occurrence in
(fetched_at, snapshot_id, pos) order wins", so one distributed job computes
the outcome of all runs.

The classified elements are checkpointed to the shared folder before
writing: counts and writes come from one evaluation, and appending to the
store cannot change what the anti join already decided.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.time import utc
from alertlake.operators.flatten import discover_columns, flatten_wide
from alertlake.operators.identity import METADATA_COLUMNS, RECORD_PREFIX, batch_key_expr, with_identity
from alertlake.session import fresh_path, materialize, observed, path_exists, shared_dir
from alertlake.sinks.files import (
    HOUR_PARTITIONS,
    list_documents,
    record_body,
    write_documents,
    write_partitioned_json,
)
from alertlake.sources.feed import (
    classify_snapshots,
    distinct_snapshots,
    feature_rejection,
    read_snapshots,
    snapshot_rejection,
    unnest_features,
)
from alertlake.sources.tables import read_table

RUN_TS = dt.datetime(2025, 5, 2, 0, 0, 0)
FETCH_ORDER = ("fetched_at", "snapshot_id")
LANDING_ORDER = ("landed_at", "snapshot_id")
KEEP = ["snapshot_id", "feed", "fetched_at", "landed_at"]
RECORD_KEYS = ["object_key", "snapshot_id", "pos"]


def good_snapshots(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    snaps = classify_snapshots(distinct_snapshots(read_snapshots(spark, data_dir)))
    return snaps if where is None else snaps.where(where)


class RecordStore:
    """The raw record store: a listing of keys stored before, plus the
    records this library wrote under ``root``, hour-partitioned or as one
    document each. ``root`` may be on any storage that Spark reads."""

    def __init__(self, spark: SparkSession, root: str, listing: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.listing = listing

    def written(self, days: list[str] | None = None) -> DataFrame | None:
        """Records under ``root``; with ``days`` (like ``20250301``), only folders of those are read."""
        if not path_exists(self.spark, self.root):
            return None
        schema = "object_key string, snapshot_id bigint, pos int, alert_id string, download_timestamp string, " + ", ".join(
            f"{p} string" for p in HOUR_PARTITIONS
        )
        records = self.spark.read.schema(schema).json(self.root)
        return records if days is None else records.where(F.concat(*HOUR_PARTITIONS[:3]).isin(days))

    def documents(self, root: str) -> DataFrame | None:
        """Keys of the documents under ``root``, told from their paths."""
        if not path_exists(self.spark, root):
            return None
        return list_documents(self.spark, root, RECORD_PREFIX).select("object_key")

    def keys(self, days: list[str], sink: str = "partitioned", doc_root: str | None = None) -> DataFrame:
        """Keys that the store holds, those of ``days`` at least."""
        parts = []
        if self.listing is not None:
            parts.append(self.listing.select("object_key"))
        w = self.documents(doc_root or self.root) if sink == "documents" else self.written(days)
        if w is not None:
            parts.append(w.select("object_key"))
        if not parts:
            return self.spark.createDataFrame([], "object_key string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def mark_first_writes(valid: DataFrame, stored_keys: DataFrame, order: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """Adds ``saved``: the first candidate of its object_key in ``order`` (then
    pos) whose key the store does not hold. Keys compare as exact text.

    The first occurrence is a ``min`` over a struct, which aggregates
    partially before the shuffle, so a key repeated by a third of the rows
    costs no more than any other."""
    first = valid.groupBy("object_key").agg(F.min(F.struct(*order, "pos")).alias("_first"))
    winners = first.join(stored_keys.distinct(), "object_key", "left_anti").select(
        "object_key", F.col("_first.snapshot_id").alias("snapshot_id"), F.col("_first.pos").alias("pos"), F.lit(True).alias("_win")
    )
    marked = valid.join(winners, RECORD_KEYS, "left")
    return marked.withColumn("saved", F.coalesce(F.col("_win"), F.lit(False))).drop("_win")


@dataclass
class IngestRun:
    elements: DataFrame
    counts: DataFrame
    rejected: DataFrame
    records: DataFrame
    saved_count: int


def classify_elements(
    snaps: DataFrame, stored_keys: Callable[[list[str]], DataFrame], run_ts: dt.datetime, limit: int | None, order: tuple[str, ...]
) -> DataFrame:
    """Every element of good snapshots with its outcome: saved, skipped, error.

    Bodies are parsed and identities computed once: the unnested elements
    are stored in the shared folder before the first-write marking reads
    them twice (aggregate and join). ``stored_keys`` is asked for the days that
    the elements' keys begin with, a list that grows with time and not with alerts."""
    elems = unnest_features(snaps, limit=limit, keep=KEEP, exact=True)
    elems = materialize(with_identity(elems, run_ts), "ingest-elements")
    valid = elems.where("valid")
    days = sorted(r[0] for r in valid.select(F.concat(*HOUR_PARTITIONS[:3])).distinct().collect())
    marked = mark_first_writes(valid, stored_keys(days), order)
    marked = marked.withColumn("outcome", F.when(F.col("saved"), F.lit("saved")).otherwise(F.lit("skipped")))
    invalid = elems.where(~F.col("valid")).withColumn("reason", feature_rejection()).withColumn("outcome", F.lit("error"))
    return marked.unionByName(invalid, allowMissingColumns=True)


def ingest_counts(snaps: DataFrame, elements: DataFrame) -> DataFrame:
    """saved, skipped, errors and total per good snapshot; a good snapshot
    without a features list has a row of zeros."""
    per = elements.groupBy("snapshot_id").agg(
        F.count_if(F.col("outcome") == "saved").alias("saved"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )
    good = snaps.where("ok").select("snapshot_id")
    out = good.join(per, "snapshot_id", "left")
    return out.select("snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("saved", "skipped", "errors", "total")])


def rejected_items(snaps: DataFrame, elements: DataFrame) -> DataFrame:
    """Quarantine: bad snapshots (pos null) and bad features of good ones."""
    bad_snaps = snaps.where(~F.col("ok")).select(
        "snapshot_id", F.lit(None).cast("int").alias("pos"), snapshot_rejection(snaps).alias("reason"), F.col("body").alias("raw")
    )
    bad_feats = elements.where(F.col("outcome") == "error").select("snapshot_id", "pos", "reason", "raw")
    return bad_snaps.unionByName(bad_feats)


def flat_records(saved: DataFrame, columns: dict[str, str] | None) -> DataFrame:
    """Saved elements as records: keys, metadata, then every flattened leaf."""
    if columns is None:
        columns = discover_columns(saved)
    keys = RECORD_KEYS + METADATA_COLUMNS + ["fetched_at"]
    return flatten_wide(saved, keys, columns, reserved=tuple(keys))


def run_ingest(
    spark: SparkSession,
    snaps: DataFrame,
    store: RecordStore,
    run_ts: dt.datetime = RUN_TS,
    limit: int | None = None,
    order: tuple[str, ...] = FETCH_ORDER,
    sink: str = "partitioned",
    doc_root: str | None = None,
    doc_format: str = "json",
    quarantine: str | None = None,
    columns: dict[str, str] | None = None,
) -> IngestRun:
    """One ingest over ``snaps`` against ``store``; writes only new records.

    ``sink`` is ``partitioned`` (JSON under alert-hour directories in
    ``store.root``) or ``documents`` (one JSON document per record at its
    object_key under ``doc_root``; ``doc_format`` json indents by two,
    ndjson is compact). Rejected items go to ``quarantine`` when given.
    """
    shared_dir(spark)
    elements, seen = observed(
        classify_elements(snaps, lambda days: store.keys(days, sink, doc_root), run_ts, limit, order), saved=F.count_if(F.col("outcome") == "saved")
    )
    elements = materialize(elements, "ingest-outcomes")
    saved_count = seen["saved"]
    counts = ingest_counts(snaps, elements)
    rejected = rejected_items(snaps, elements)
    saved = elements.where(F.col("outcome") == "saved")
    records = flat_records(saved, columns)
    if quarantine:
        rejected.write.mode("append").parquet(quarantine)
    if saved_count:
        if sink == "partitioned":
            write_partitioned_json(records.drop("fetched_at"), store.root, HOUR_PARTITIONS)
        elif sink == "documents":
            body_cols = [c for c in records.columns if c not in ("object_key", "snapshot_id", "pos", "fetched_at")]
            docs = records.select("object_key", record_body(body_cols, pretty=doc_format == "json").alias("body"))
            write_documents(spark, docs, doc_root or store.root)
        else:
            raise ValueError(f"unknown sink {sink!r}")
    return IngestRun(elements, counts, rejected, records, saved_count)


@dataclass
class BatchRun:
    records: DataFrame
    counts: DataFrame


def run_batch_ingest(spark: SparkSession, snaps: DataFrame, root: str, run_ts: dt.datetime = RUN_TS, columns: dict[str, str] | None = None) -> BatchRun:
    """Batch mode: every valid alert of each good snapshot goes into one
    NDJSON file per snapshot under its download hour; the store is not
    consulted and nothing is skipped. Returns the records as written, and
    saved, skipped, errors and total of each good snapshot."""
    elems = unnest_features(snaps, keep=KEEP, exact=True)
    outcome = F.when(F.col("valid"), F.lit("saved")).otherwise(F.lit("error"))
    elems = materialize(with_identity(elems, run_ts).withColumn("outcome", outcome), "batch-elements")
    valid = elems.where("valid").withColumn("batch_key", batch_key_expr())
    if columns is None:
        columns = discover_columns(valid)
    keys = ["batch_key", "snapshot_id", "pos", "fetched_at"] + METADATA_COLUMNS
    recs = flatten_wide(valid, keys, columns, reserved=tuple(keys + ["object_key"]))
    parts = ["batch_year", "batch_month", "batch_day", "batch_hour", "batch_snapshot"]
    ts = F.col("fetched_at")
    out = recs.select(
        "*",
        F.date_format(ts, "yyyy").alias("batch_year"),
        F.date_format(ts, "MM").alias("batch_month"),
        F.date_format(ts, "dd").alias("batch_day"),
        F.date_format(ts, "HH").alias("batch_hour"),
        F.col("snapshot_id").alias("batch_snapshot"),
    ).drop("fetched_at")
    (
        out.repartition("batch_snapshot")
        .sortWithinPartitions("batch_snapshot", "pos")
        .write.mode("append")
        .partitionBy(*parts)
        .option("ignoreNullFields", "false")
        .json(root)
    )
    schema = "batch_key string, snapshot_id bigint, pos int, alert_id string, download_timestamp string, " + ", ".join(
        f"{p} string" for p in HOUR_PARTITIONS
    )
    return BatchRun(spark.read.schema(schema).json(root), ingest_counts(snaps, elems))


# ---------------------------------------------------------------- reports


def features_with_identity(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Valid features of distinct ok snapshots with all identity columns."""
    elems = unnest_features(good_snapshots(spark, data_dir), keep=KEEP)
    return with_identity(elems.where("valid"), run_ts)


def _store(spark: SparkSession, data_dir: str, name: str) -> RecordStore:
    return RecordStore(spark, fresh_path(spark, name), read_table(spark, data_dir, "stored_objects"))


RECORD_COLUMNS = [
    "object_key", "snapshot_id", "pos", "alert_id", "download_timestamp",
    "alert_year", "alert_month", "alert_day", "alert_hour",
]


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest into a new record store seeded with the store listing
    and return the records it wrote, read back from the store."""
    store = _store(spark, data_dir, "bronze-store")
    snaps = good_snapshots(spark, data_dir)
    run_ingest(spark, snaps, store, quarantine=store.root + "-quarantine")
    schema = ", ".join(
        [
            "object_key string", "snapshot_id bigint", "pos int", "alert_id string", "download_timestamp string",
            "properties_event string", "properties_severity string", "properties_headline string",
        ]
        + [f"{p} string" for p in HOUR_PARTITIONS]
    )
    written = spark.read.schema(schema).json(store.root)
    return written.select(*RECORD_COLUMNS, "properties_event", "properties_severity", "properties_headline")


def ingest_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """saved, skipped, errors, total per good snapshot of one ingest."""
    store = _store(spark, data_dir, "bronze-store")
    return run_ingest(spark, good_snapshots(spark, data_dir), store).counts


def rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a second ingest over the same snapshots: saves nothing."""
    store = _store(spark, data_dir, "bronze-store")
    snaps = good_snapshots(spark, data_dir)
    run_ingest(spark, snaps, store)
    second = run_ingest(spark, snaps, store)
    return second.counts


def restart_records(spark: SparkSession, data_dir: str, stop_at: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Ingest stopped after the snapshots fetched before ``stop_at``, then
    restarted over all snapshots: the records both runs wrote."""
    store = _store(spark, data_dir, "bronze-store")
    run_ingest(spark, good_snapshots(spark, data_dir, F.col("fetched_at") < utc(stop_at)), store)
    run_ingest(spark, good_snapshots(spark, data_dir), store)
    return store.written().select("object_key", "snapshot_id", "pos", "alert_id")


def limited_ingest_counts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    store = _store(spark, data_dir, "bronze-store")
    return run_ingest(spark, good_snapshots(spark, data_dir), store, limit=limit).counts


def batch_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "bronze-batch")
    return run_batch_ingest(spark, good_snapshots(spark, data_dir), root).records.select(
        "batch_key", *RECORD_COLUMNS[1:]
    ).drop("object_key")


def document_export(spark: SparkSession, data_dir: str, doc_format: str = "json") -> DataFrame:
    """One document per saved record, written at its object_key; returns
    ``(object_key, body)`` as written."""
    store = _store(spark, data_dir, "bronze-docs")
    run = run_ingest(spark, good_snapshots(spark, data_dir), store, sink="documents", doc_format=doc_format)
    body_cols = [c for c in run.records.columns if c not in ("object_key", "snapshot_id", "pos", "fetched_at")]
    return run.records.select("object_key", record_body(body_cols, pretty=doc_format == "json").alias("body"))


def split_items(snaps: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write the valid features of ``snaps`` to one folder, and its rejected
    snapshots and features, each with a reason, to another. Both are appended to."""
    elems = unnest_features(snaps, keep=KEEP)
    elems = materialize(elems.select("snapshot_id", "pos", "raw", feature_rejection().alias("reason")), "split-elements")
    elems.where("reason is null").drop("reason").write.mode("append").parquet(good_path)
    rejected_items(snaps, elems.withColumn("outcome", F.when(F.col("reason").isNotNull(), F.lit("error")))).write.mode("append").parquet(quarantine_path)


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected snapshots and features with the reason for each, as the quarantine holds them."""
    root = fresh_path(spark, "split-items")
    split_items(good_snapshots(spark, data_dir), root + "-good", root + "-quarantine")
    return spark.read.parquet(root + "-quarantine")


def first_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First occurrence of each storage key the store does not hold. The keys are
    stored before they are compared, so each snapshot is parsed once."""
    feats = materialize(features_with_identity(spark, data_dir).select(*RECORD_KEYS, "fetched_at"), "alert-keys")
    listing = read_table(spark, data_dir, "stored_objects").select("object_key")
    return mark_first_writes(feats, listing).where("saved").select(*RECORD_KEYS)


def store_orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records whose key no landed snapshot would produce."""
    keys = features_with_identity(spark, data_dir).select("object_key")
    return read_table(spark, data_dir, "stored_objects").join(keys, "object_key", "left_anti")


def ingest_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = ingest_records(spark, data_dir)
    return recs.groupBy(*HOUR_PARTITIONS).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("alert_id").alias("alerts")
    )
