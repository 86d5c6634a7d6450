"""Reports over the poll log: arrival lag, failure shares, per-location
history, label splitting, change notifications and dedup of re-sent rows.

All are grouped aggregations with partial (map-side) aggregation, so the
continually polled location costs no more than its share of partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.text import FAILURE_PREFIXES, LABEL_SEPARATOR, NO_ALERTS
from alertlake.operators.sequence import previous_value
from alertlake.session import pin_utc
from alertlake.sources.tables import LOCATION_POLLS, read_table

DAY_SECONDS = 86400
POLL_COLUMNS = [f.name for f in LOCATION_POLLS.fields]
# A label as the lookup prints it: group 1 is the headline (up to the last
# " (sent: "), group 2 the sent text up to the closing parenthesis.
LABEL_PATTERN = r"(?s)^(.*) \(sent: (.*)\)$"
LABEL_OPEN_PATTERN = r"(?s)^(.*) \(sent: (.*)$"


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "location_polls")


def lag_seconds() -> Column:
    """landed_at - queried_at in seconds, with fractions."""
    return (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("queried_at"))) / F.lit(1_000_000.0)


def has_alerts(alerts: Column) -> Column:
    """A summary that lists alerts: not null, not 'No alerts', no failure."""
    failed = F.lit(False)
    for p in FAILURE_PREFIXES:
        failed = failed | alerts.startswith(p)
    return alerts.isNotNull() & (alerts != NO_ALERTS) & ~failed


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = polls(spark, data_dir).where(F.col("queried_at").isNotNull()).withColumn("lag", lag_seconds())
    return df.groupBy(F.to_date("queried_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > DAY_SECONDS).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


def lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of lag per day from a mergeable quantile
    sketch: rank error at most 1/accuracy of the day's rows."""
    df = polls(spark, data_dir).where(F.col("queried_at").isNotNull()).withColumn("lag", lag_seconds())
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    out = df.groupBy(F.to_date("queried_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    df = polls(spark, data_dir).distinct()
    a = F.col("alerts")
    http = a.startswith("HTTPError: ") | a.startswith("Error: HTTP ")
    url = a.startswith("URLError: ")
    exc = a.startswith("Exception: ")
    none = a.isNull()
    no = a == NO_ALERTS
    out = df.groupBy(F.to_date("queried_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(no).alias("no_alerts"),
        F.count_if(~none & ~no & ~http & ~url & ~exc).alias("with_alerts"),
        F.count_if(http).alias("http_errors"),
        F.count_if(url).alias("url_errors"),
        F.count_if(exc).alias("exceptions"),
        F.count_if(none).alias("null_alerts"),
    )
    return out.withColumn("failure_rate", (F.col("http_errors") + F.col("url_errors") + F.col("exceptions")) / F.col("polls"))


def poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    df = polls(spark, data_dir).distinct()
    return df.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("queried_at").alias("first_queried"),
        F.max("queried_at").alias("last_queried"),
        F.count_if(has_alerts(F.col("alerts"))).alias("with_alerts"),
        F.countDistinct("alerts").alias("distinct_summaries"),
    )


def split_labels(alerts: DataFrame) -> DataFrame:
    """One row per label of each summary that lists alerts: pos, headline and
    sent. A label without ' (sent: ' is all headline with a null sent."""
    used = alerts.where(has_alerts(F.col("alerts")))
    keys = [c for c in used.columns if c != "alerts"]
    exploded = used.select(*keys, F.posexplode(F.split(F.col("alerts"), LABEL_SEPARATOR, -1)).alias("pos", "label"))
    lab = F.col("label")
    closed = lab.rlike(LABEL_PATTERN)
    opened = lab.rlike(LABEL_OPEN_PATTERN)
    headline = (
        F.when(closed, F.regexp_extract(lab, LABEL_PATTERN, 1))
        .when(opened, F.regexp_extract(lab, LABEL_OPEN_PATTERN, 1))
        .otherwise(lab)
    )
    sent = F.when(closed, F.regexp_extract(lab, LABEL_PATTERN, 2)).when(opened, F.regexp_extract(lab, LABEL_OPEN_PATTERN, 2))
    return exploded.select(*keys, F.col("pos").cast("int").alias("pos"), headline.alias("headline"), sent.alias("sent"))


def poll_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_labels(polls(spark, data_dir).select("location_id", "queried_at", "alerts"))


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's first poll and every poll whose summary differs from
    the one before (null-safe, exact text)."""
    df = polls(spark, data_dir).where(F.col("queried_at").isNotNull()).distinct()
    chosen = df.groupBy("location_id", "queried_at").agg(
        F.min(F.struct("landed_at", F.col("alerts").isNotNull().alias("_nn"), "alerts")).alias("m")
    ).select("location_id", "queried_at", F.col("m.alerts").alias("alerts"))
    withprev = previous_value(chosen, "location_id", "queried_at", "alerts", F.to_date("queried_at"), out="previous_alerts")
    changed = ~F.col("_has_previous") | ~F.col("previous_alerts").eqNullSafe(F.col("alerts"))
    return withprev.where(changed).select("location_id", "queried_at", "previous_alerts", "alerts")


def dedup_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll (all columns but landed_at equal, nulls equal): its
    first arrival and how many copies arrived."""
    df = polls(spark, data_dir)
    keys = [c for c in POLL_COLUMNS if c != "landed_at"]
    return df.groupBy(*keys).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named like the input tables (session time
# zone UTC) that state what the reports above return; tests compare them.

USED_SUMMARY_SQL = (
    "alerts IS NOT NULL AND alerts <> 'No alerts' AND NOT (starts_with(alerts, 'Error: ') "
    "OR starts_with(alerts, 'HTTPError: ') OR starts_with(alerts, 'URLError: ') OR starts_with(alerts, 'Exception: '))"
)

ARRIVAL_LAG_SQL = """
WITH l AS (
  SELECT CAST(queried_at AS DATE) AS day, (epoch_us(landed_at) - epoch_us(queried_at)) / 1e6 AS lag
  FROM location_polls WHERE queried_at IS NOT NULL
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM l GROUP BY day
"""

FAILURE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM location_polls),
c AS (
  SELECT CAST(queried_at AS DATE) AS day,
         count(*) AS polls,
         count(*) FILTER (WHERE alerts = 'No alerts') AS no_alerts,
         count(*) FILTER (WHERE starts_with(alerts, 'HTTPError: ') OR starts_with(alerts, 'Error: HTTP ')) AS http_errors,
         count(*) FILTER (WHERE starts_with(alerts, 'URLError: ')) AS url_errors,
         count(*) FILTER (WHERE starts_with(alerts, 'Exception: ')) AS exceptions,
         count(*) FILTER (WHERE alerts IS NULL) AS null_alerts
  FROM d GROUP BY 1
)
SELECT day, polls, no_alerts,
       polls - no_alerts - http_errors - url_errors - exceptions - null_alerts AS with_alerts,
       http_errors, url_errors, exceptions, null_alerts,
       (http_errors + url_errors + exceptions) / polls AS failure_rate
FROM c
"""

POLL_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM location_polls)
SELECT location_id, count(*) AS polls, min(queried_at) AS first_queried, max(queried_at) AS last_queried,
       count(*) FILTER (WHERE {USED_SUMMARY_SQL}) AS with_alerts,
       count(DISTINCT alerts) AS distinct_summaries
FROM d GROUP BY location_id
"""

POLL_DEDUP_SQL = """
SELECT location_id, city, state, postal_code, latitude, longitude, population, alerts, queried_at,
       min(landed_at) AS landed_at, count(*) AS copies
FROM location_polls
GROUP BY location_id, city, state, postal_code, latitude, longitude, population, alerts, queried_at
"""

POLL_LABELS_SQL = f"""
WITH used AS (
  SELECT location_id, queried_at, string_split(alerts, '; ') AS labels
  FROM location_polls WHERE {USED_SUMMARY_SQL}
),
l AS (
  SELECT location_id, queried_at, unnest(labels) AS label, generate_subscripts(labels, 1) - 1 AS pos FROM used
)
SELECT location_id, queried_at, CAST(pos AS INTEGER) AS pos,
  CASE WHEN regexp_matches(label, '(?s)^(.*) \\(sent: (.*)\\)$') THEN regexp_extract(label, '(?s)^(.*) \\(sent: (.*)\\)$', 1)
       WHEN regexp_matches(label, '(?s)^(.*) \\(sent: (.*)$') THEN regexp_extract(label, '(?s)^(.*) \\(sent: (.*)$', 1)
       ELSE label END AS headline,
  CASE WHEN regexp_matches(label, '(?s)^(.*) \\(sent: (.*)\\)$') THEN regexp_extract(label, '(?s)^(.*) \\(sent: (.*)\\)$', 2)
       WHEN regexp_matches(label, '(?s)^(.*) \\(sent: (.*)$') THEN regexp_extract(label, '(?s)^(.*) \\(sent: (.*)$', 2)
       END AS sent
FROM l
"""

ALERT_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM location_polls WHERE queried_at IS NOT NULL),
k AS (
  SELECT location_id, queried_at, first(alerts ORDER BY landed_at, alerts NULLS FIRST) AS alerts
  FROM d GROUP BY location_id, queried_at
),
w AS (
  SELECT *, lag(alerts) OVER (PARTITION BY location_id ORDER BY queried_at) AS previous_alerts,
         row_number() OVER (PARTITION BY location_id ORDER BY queried_at) AS rn
  FROM k
)
SELECT location_id, queried_at, previous_alerts, alerts
FROM w WHERE rn = 1 OR alerts IS DISTINCT FROM previous_alerts
"""
