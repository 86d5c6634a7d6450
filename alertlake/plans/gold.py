"""Gold load: the poll log into a date-partitioned, insert-only table.

Every source row gets ``event_date`` (the UTC date of ``queried_at``, or the
run date when the source has no ``queried_at`` column) and ``record_id``, a
fingerprint of all its columns. A load then routes rows by the target's
high-water mark (the latest ``event_date`` it holds):

* ``new``      - dated after the mark: appended without any check;
* ``overlap``  - dated on or before the mark, or undated: inserted only when
                 the target lacks their ``record_id`` (a left anti join).

The source is read and hashed once, into the shared folder. New and late rows
are then committed in one append, and counted while they are written. The id scan
of the target is restricted to the dates the overlap rows carry (partition
pruning); the id covers the date, so no match is lost by it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.hashing import null_safe_fingerprint, row_fingerprint
from alertlake.functions.time import utc
from alertlake.session import fresh_name, fresh_path, materialize, observed, pin_utc
from alertlake.sinks.tables import append, create_namespace, create_partitioned, quote
from alertlake.sources.tables import read_table

PARTITION = "event_date"
ID = "record_id"
ROUTE = "_route"
GOLD_COLUMNS = [
    "location_id", "city", "state", "postal_code", "latitude", "longitude",
    "population", "alerts", "queried_at", "event_date", "record_id",
]


def with_event_date(df: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """``event_date``: the UTC date of ``queried_at``; when the source has no
    ``queried_at`` column every row takes ``run_date`` (today by default)."""
    if "queried_at" in df.columns:
        return df.withColumn(PARTITION, F.to_date(F.col("queried_at")))
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    return df.withColumn(PARTITION, F.lit(day))


def with_record_id(df: DataFrame, null_safe: bool = False) -> DataFrame:
    """``record_id``: SHA-256 hex over every column in order, event_date
    included. The default skips nulls (ids stay compatible with earlier
    loads); ``null_safe`` keeps the position of every null."""
    cols = [c for c in df.columns if c != ID]
    fp = null_safe_fingerprint(df, cols) if null_safe else row_fingerprint(df, cols)
    return df.withColumn(ID, fp)


def fingerprinted(df: DataFrame, run_date: dt.date | None = None, null_safe: bool = False) -> DataFrame:
    return with_record_id(with_event_date(df, run_date), null_safe)


def poll_source(spark: SparkSession, data_dir: str, landed_before: dt.datetime | None = None) -> DataFrame:
    """The poll log as a load source: every row, ``landed_at`` dropped
    (optionally only rows landed before a moment)."""
    polls = read_table(spark, data_dir, "location_polls")
    if landed_before is not None:
        polls = polls.where(F.col("landed_at") < utc(landed_before))
    return polls.drop("landed_at")


def route(mark: dt.date | None) -> Column:
    """'new' after the mark (every row when there is no mark), else 'overlap'."""
    if mark is None:
        return F.lit("new")
    return F.when(F.col(PARTITION) > F.lit(mark), F.lit("new")).otherwise(F.lit("overlap"))


@dataclass
class LoadCounts:
    source_rows: int
    appended: int
    merged: int

    @property
    def inserted(self) -> int:
        return self.appended + self.merged

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.source_rows, self.appended, self.merged, self.inserted)],
            "source_rows bigint, appended bigint, merged bigint, inserted bigint",
        )


class GoldTable:
    """A date-partitioned catalog table loaded insert-only by ``record_id``."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.name = name
        self.location = location
        self.fmt = fmt

    @classmethod
    def fresh(cls, spark: SparkSession, table: str = "poll_log") -> "GoldTable":
        """A table in a new namespace whose files live in the shared folder."""
        ns = fresh_name("alerts_gold")
        return cls(spark, f"{ns}.{table}", fresh_path(spark, ns))

    @property
    def namespace(self) -> str:
        return self.name.rsplit(".", 1)[0]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(quote(self.name))

    def high_water_mark(self) -> dt.date | None:
        """Latest event_date held; None for a missing or undated table. A
        partial and final aggregate over one column, returned as a literal."""
        if not self.exists():
            return None
        return self.read().agg(F.max(PARTITION)).first()[0]

    def late_arrivals(self, overlap: DataFrame) -> DataFrame:
        """Overlap rows whose record_id the target lacks; repeats kept.

        The target's ids are read only from the dates present among the
        overlap rows (a small set of days, collected as literals)."""
        target = self.read()
        days = [r[0] for r in overlap.select(PARTITION).distinct().collect()]
        known = [d for d in days if d is not None]
        cond = F.col(PARTITION).isin(known) if known else F.lit(False)
        if any(d is None for d in days):
            cond = cond | F.col(PARTITION).isNull()
        ids = target.where(cond).select(ID)
        return overlap.join(ids, ID, "left_anti")

    def load(self, source: DataFrame, dedup: bool = False, stop_after_append: bool = False) -> LoadCounts:
        """One run: create on first load, else route, check and append once.

        ``source`` carries event_date and record_id already. ``dedup`` keeps
        one row per record_id of the input first. ``stop_after_append``
        commits only the rows past the mark, as a run interrupted between its
        two phases would; a later run completes the work."""
        source = source.select(*[c for c in source.columns if c != ROUTE])
        if dedup:
            source = source.dropDuplicates([ID])
        if not self.exists():
            create_namespace(self.spark, self.namespace, self.location)
            rows, seen = observed(source, n=F.count("*"))
            create_partitioned(rows, quote(self.name), PARTITION, self.fmt)
            return LoadCounts(seen["n"], seen["n"], 0)
        rows, source_seen = observed(source, n=F.count("*"))
        source = materialize(rows, "gold-source")
        mark = self.high_water_mark()
        routed = source.withColumn(ROUTE, route(mark))
        new = routed.where(F.col(ROUTE) == "new")
        overlap = routed.where(F.col(ROUTE) == "overlap")
        if stop_after_append:
            insert = new
        else:
            insert = new.unionByName(self.late_arrivals(overlap))
        is_new = F.col(ROUTE) == "new"
        insert, seen = observed(insert, appended=F.count_if(is_new), merged=F.count_if(~is_new))
        append(insert.select(*self.read().columns), quote(self.name), PARTITION, self.fmt)
        # a stream's batches have a session of their own, whose writes this one does not notice
        self.spark.catalog.refreshTable(quote(self.name))
        return LoadCounts(source_seen["n"], seen["appended"], seen["merged"])


# ---------------------------------------------------------------- queries

INCREMENTAL_CUTOFF = dt.datetime(2025, 4, 1)


def _prepared(spark: SparkSession, data_dir: str, landed_before: dt.datetime | None = None) -> DataFrame:
    pin_utc(spark)
    return fingerprinted(poll_source(spark, data_dir, landed_before))


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).select(*GOLD_COLUMNS)


def null_safe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return fingerprinted(poll_source(spark, data_dir), null_safe=True).select(*GOLD_COLUMNS)


def rows_dated_by_run(polls: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of a source without queried_at: all dated ``run_date``."""
    return fingerprinted(polls, run_date=run_date)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir))
    return table.read().select(*GOLD_COLUMNS)


def _two_runs(spark: SparkSession, data_dir: str, dedup: bool = False) -> tuple[GoldTable, LoadCounts]:
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir, INCREMENTAL_CUTOFF), dedup=dedup)
    counts = table.load(_prepared(spark, data_dir), dedup=dedup)
    return table, counts


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _two_runs(spark, data_dir)
    return table.read().select(*GOLD_COLUMNS)


def incremental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, counts = _two_runs(spark, data_dir)
    return counts.to_df(spark)


def rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _two_runs(spark, data_dir)
    return table.load(_prepared(spark, data_dir)).to_df(spark)


def resumed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2 stops after committing its append; run 3 completes the load."""
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir, INCREMENTAL_CUTOFF))
    table.load(_prepared(spark, data_dir), stop_after_append=True)
    table.load(_prepared(spark, data_dir))
    return table.read().select(*GOLD_COLUMNS)


def dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _two_runs(spark, data_dir, dedup=True)
    return table.read().select(*GOLD_COLUMNS)


def water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir, INCREMENTAL_CUTOFF))
    return spark.createDataFrame([(table.high_water_mark(),)], "hwm date")


def routed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir, INCREMENTAL_CUTOFF))
    src = _prepared(spark, data_dir)
    return src.select(ID, PARTITION, route(table.high_water_mark()).alias("route"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = GoldTable.fresh(spark)
    table.load(_prepared(spark, data_dir, INCREMENTAL_CUTOFF))
    src = _prepared(spark, data_dir).withColumn(ROUTE, route(table.high_water_mark()))
    late = table.late_arrivals(src.where(F.col(ROUTE) == "overlap"))
    return late.select(ID, "location_id", "alerts", "queried_at", PARTITION)


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _two_runs(spark, data_dir)
    return (
        table.read()
        .groupBy(PARTITION)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(ID).alias("distinct_ids"))
        .withColumn("duplicates", F.col("rows") - F.col("distinct_ids"))
    )


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, its row with the greatest (queried_at, record_id): a
    max over a struct, aggregated partially before the shuffle."""
    table, _ = _two_runs(spark, data_dir, dedup=True)
    best = (
        table.read()
        .where(F.col("queried_at").isNotNull())
        .groupBy("location_id")
        .agg(F.max(F.struct("queried_at", ID, "alerts", PARTITION)).alias("b"))
    )
    return best.select("location_id", "b.queried_at", "b.alerts", f"b.{PARTITION}", f"b.{ID}")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named like the input tables, session time
# zone UTC. ``fp`` is the poll log with event_date and record_id; r1 is the
# first load (rows landed before the cutoff), r2 the second run's inserts.

TIMESTAMP_TEXT_SQL = (
    "strftime(queried_at, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(queried_at) % 1000000 = 0 THEN '' "
    "ELSE '.' || rtrim(lpad(CAST(epoch_us(queried_at) % 1000000 AS VARCHAR), 6, '0'), '0') END"
)

FINGERPRINT_CTE_SQL = f"""
WITH fp AS (
  SELECT location_id, city, state, postal_code, latitude, longitude, population, alerts, queried_at,
         CAST(queried_at AS DATE) AS event_date, landed_at,
         sha256(concat_ws('||', CAST(location_id AS VARCHAR), city, state, postal_code,
                CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), CAST(population AS VARCHAR), alerts,
                {TIMESTAMP_TEXT_SQL}, CAST(CAST(queried_at AS DATE) AS VARCHAR))) AS record_id
  FROM location_polls
),
r1 AS (SELECT * FROM fp WHERE landed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
m AS (SELECT max(event_date) AS mark FROM r1),
routed AS (
  SELECT fp.*, CASE WHEN m.mark IS NULL OR fp.event_date > m.mark THEN 'new' ELSE 'overlap' END AS route
  FROM fp CROSS JOIN m
),
late AS (
  SELECT * FROM routed WHERE route = 'overlap'
  AND NOT EXISTS (SELECT 1 FROM r1 WHERE r1.record_id = routed.record_id)
),
r2 AS (SELECT * EXCLUDE (route) FROM routed WHERE route = 'new' UNION ALL SELECT * EXCLUDE (route) FROM late),
final AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2)
"""

GOLD_SELECT_SQL = (
    "SELECT location_id, city, state, postal_code, latitude, longitude, population, alerts, queried_at, "
    "event_date, record_id"
)

ROW_FINGERPRINT_SQL = FINGERPRINT_CTE_SQL + GOLD_SELECT_SQL + " FROM fp"

GOLD_INCREMENTAL_SQL = FINGERPRINT_CTE_SQL + GOLD_SELECT_SQL + " FROM final"

HIGH_WATER_MARK_SQL = FINGERPRINT_CTE_SQL + "SELECT mark AS hwm FROM m"

HWM_SPLIT_SQL = FINGERPRINT_CTE_SQL + "SELECT record_id, event_date, route FROM routed"

LATE_ARRIVALS_SQL = FINGERPRINT_CTE_SQL + "SELECT record_id, location_id, alerts, queried_at, event_date FROM late"

GOLD_LOAD_COUNTS_SQL = FINGERPRINT_CTE_SQL + """
SELECT (SELECT count(*) FROM fp) AS source_rows,
       (SELECT count(*) FROM routed WHERE route = 'new') AS appended,
       (SELECT count(*) FROM late) AS merged,
       (SELECT count(*) FROM r2) AS inserted
"""

GOLD_RERUN_SQL = FINGERPRINT_CTE_SQL + """
SELECT count(*) AS source_rows, CAST(0 AS BIGINT) AS appended, CAST(0 AS BIGINT) AS merged, CAST(0 AS BIGINT) AS inserted
FROM fp
"""

GOLD_PARTITION_STATS_SQL = FINGERPRINT_CTE_SQL + """
SELECT event_date, count(*) AS rows, count(DISTINCT record_id) AS distinct_ids,
       count(*) - count(DISTINCT record_id) AS duplicates
FROM final GROUP BY event_date
"""

GOLD_FIRST_LOAD_SQL = ROW_FINGERPRINT_SQL

EVENT_DATE_DEFAULT_SQL = """
SELECT location_id, city, state, postal_code, latitude, longitude, population, alerts,
       DATE '2025-05-02' AS event_date,
       sha256(concat_ws('||', CAST(location_id AS VARCHAR), city, state, postal_code,
              CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), CAST(population AS VARCHAR), alerts,
              '2025-05-02')) AS record_id
FROM location_polls
"""
