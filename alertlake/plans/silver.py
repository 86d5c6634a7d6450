"""Silver enrichment: locations with the alerts in force at their point.

Two ways to fill a location's ``alerts`` summary:

* local match - the alerts of each feed's latest snapshot at the poll time
  whose validity interval holds that time and whose polygon holds the point
  (a grid-cell equi-join refined by ray casting, see ``operators.spatial``);
* lookup - a point-lookup response per distinct point (recorded responses, or
  a caller-supplied fetch function run on executors with ``mapInPandas``),
  failures kept as text.

Both summarise matches as labels joined in response order, or 'No alerts',
and append one row per location to the poll log.

Which snapshot is in force at a time is an interval lookup: each ok snapshot
holds from its fetch until the next fetch of its feed. Intervals are exploded
into the days they touch so that evaluation times meet them in an equi-join
on the day, never in a nested loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from alertlake.functions.text import LABEL_SEPARATOR, NO_ALERTS, alert_label
from alertlake.functions.time import strict_instant, utc
from alertlake.operators.identity import with_alert_id
from alertlake.operators.sequence import previous_value
from alertlake.operators.spatial import geometry_polygons, match_points
from alertlake.plans.bronze import KEEP, good_snapshots
from alertlake.session import fresh_path, materialize, pin_utc
from alertlake.sinks.files import write_parquet_append
from alertlake.sources.feed import SNAPSHOT_COLUMNS, classify_snapshots, prop_string, prop_text, unnest_features, vget, vkind
from alertlake.sources.tables import LOCATION_COLUMNS, LOCATIONS, read_table

AS_OF = dt.datetime(2025, 4, 15, 12, 0, 0)
SEVERE = ("Severe", "Extreme")
LOOK_BACK_HOURS = 6
POINT = ["latitude", "longitude"]


# ------------------------------------------------------------ alerts in force


def alert_features(snaps: DataFrame) -> DataFrame:
    """Valid features of ok snapshots with identity, validity interval,
    label and polygons."""
    feats = with_alert_id(unnest_features(snaps, keep=KEEP).where("valid"))
    valid_from = F.coalesce(*[strict_instant(prop_string(f)) for f in ("effective", "onset", "sent")])
    gtype, polys = geometry_polygons(F.col("feature"))
    return feats.select(
        *KEEP,
        "pos",
        "alert_id",
        valid_from.alias("valid_from"),
        strict_instant(prop_string("expires")).alias("valid_to"),
        alert_label(prop_text("headline"), prop_text("sent")).alias("label"),
        F.coalesce(gtype.isin("Polygon", "MultiPolygon"), F.lit(False)).alias("has_geometry"),
        polys.alias("polygons"),
        prop_text("severity").alias("severity"),
    )


def is_active(at: Column) -> Column:
    return F.col("valid_from").isNotNull() & (F.col("valid_from") <= at) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to"))
    )


def chosen_snapshots(snaps: DataFrame, ids: DataFrame) -> DataFrame:
    """Only the snapshots that ``ids`` lists, parsed afresh. Their bodies are
    stored first: a plain semi-join would let the optimizer parse every body
    below it."""
    raw = snaps.select(*SNAPSHOT_COLUMNS).join(ids.select("snapshot_id"), "snapshot_id", "left_semi")
    return classify_snapshots(materialize(raw, "chosen-snapshots"))


def latest_snapshots(snaps: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each feed's last ok snapshot fetched at or before ``as_of``.

    Only a body tells whether a snapshot is ok, and few are not. So those of each
    feed's last hours are parsed, and earlier ones only for feeds without an
    ok one among them."""
    left = snaps.where((F.col("http_status") == 200) & (F.col("fetched_at") <= utc(as_of))).select("feed", "snapshot_id", "fetched_at")
    found, hours = None, LOOK_BACK_HOURS
    while True:
        since = left.groupBy("feed").agg((F.max("fetched_at") - F.make_dt_interval(hours=F.lit(hours))).alias("since"))
        dated = left.join(since, "feed")
        recent = chosen_snapshots(snaps, dated.where("fetched_at >= since"))
        last = recent.where("ok").groupBy("feed").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m"))
        chosen = recent.join(last.select(F.col("m.snapshot_id").alias("snapshot_id")), "snapshot_id", "left_semi")
        found = chosen if found is None else found.unionByName(chosen)
        left = dated.where("fetched_at < since").drop("since").join(last, "feed", "left_anti")
        if left.isEmpty():
            return found
        hours *= 10


def active_alerts(snaps: DataFrame, as_of: dt.datetime) -> DataFrame:
    feats = alert_features(latest_snapshots(snaps, as_of))
    return feats.where(is_active(utc(as_of)))


def snapshot_intervals(snaps: DataFrame, horizon: Column) -> DataFrame:
    """Ok snapshots with ``[fetched_at, until)``: until the next ok fetch of
    the same feed, or ``horizon`` for the last one."""
    meta = snaps.where("ok").select("feed", "snapshot_id", "fetched_at", F.struct("fetched_at", "snapshot_id").alias("_o"))
    nxt = previous_value(meta, "feed", "_o", "fetched_at", F.to_date("fetched_at"), out="_next", ascending=False)
    return nxt.select("feed", "snapshot_id", "fetched_at", F.coalesce(F.col("_next"), horizon).alias("until"))


def in_force_at(intervals: DataFrame, times: DataFrame, key: str, at: str) -> DataFrame:
    """For each ``(key, at)`` row of ``times``: the snapshot of each feed in
    force at ``at``, as ``(key, snapshot_id)``. An equi-join on the day."""
    days = intervals.select(
        "snapshot_id", "fetched_at", "until",
        F.explode(F.sequence(F.to_date("fetched_at"), F.to_date("until"))).alias("_day"),
    )
    t = times.select(key, at, F.to_date(at).alias("_day"))
    hit = t.join(days, "_day").where((F.col("fetched_at") <= F.col(at)) & (F.col(at) < F.col("until")))
    return hit.select(key, "snapshot_id")


# ----------------------------------------------------------------- matching


def distinct_locations(locations: DataFrame) -> DataFrame:
    """Rows sharing a location_id are copies: keep one."""
    return locations.dropDuplicates(["location_id"])


def at_points(rows: DataFrame, per_point: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``per_point`` has for their exact coordinates,
    null where it has none. Rows without a coordinate stay out of the join, where
    they would all meet in one task."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.where(known).join(per_point, POINT, "left").unionByName(rows.where(~known), allowMissingColumns=True)


def point_matches(points: DataFrame, alerts: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """(point, alert) pairs for distinct points inside active alerts."""
    return match_points(points, alerts, POINT, ["feed", "pos", "alert_id", "label"], extra_keys=extra_keys)


def summarise(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Labels per key joined by '; ' in order of feed then pos, repeats kept."""
    agg = matches.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("feed", "pos", "label"))).alias("_l"),
    )
    return agg.select(
        *keys,
        F.array_join(F.transform(F.col("_l"), lambda x: x["label"]), LABEL_SEPARATOR).alias("alerts"),
        F.size("_l").alias("n_alerts"),
    )


def enrich_at(locations: DataFrame, alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every locations row with its alert summary and queried_at = as_of.
    Matching runs once per distinct point, then joins back to the rows."""
    points = locations.select(*POINT).distinct()
    summary = summarise(point_matches(points, alerts), POINT).drop("n_alerts")
    out = at_points(locations, summary)
    return out.select(
        *LOCATION_COLUMNS,
        F.coalesce(F.col("alerts"), F.lit(NO_ALERTS)).alias("alerts"),
        utc(as_of).alias("queried_at"),
    )


def append_to_poll_log(spark: SparkSession, df: DataFrame, poll_log: str) -> DataFrame:
    """Append once and return what was stored, so a preview equals it."""
    write_parquet_append(df, poll_log)
    return spark.read.parquet(poll_log)


def preview(stored: DataFrame, rows: int = 20) -> DataFrame:
    """The newest ``rows`` of a poll log, by time and then location. It reads what was
    stored, so a preview never looks anything up again."""
    return stored.orderBy(F.desc_nulls_last("queried_at"), "location_id").limit(rows)


# ---------------------------------------------------------------- lookups

HTTP_ERROR = "http_error"
URL_ERROR = "url_error"
ERROR = "error"
OK = "ok"


def response_text(kind: Column, status: Column, reason: Column, body: Column) -> Column:
    """The alerts text of one lookup response; failures become text."""
    doc = F.when(body.rlike(r"^[ \t\n\r]*\{"), F.try_parse_json(body))
    feats = vget(doc, "features")
    fkind = vkind(feats)
    items = feats.cast("array<variant>")
    bad_item = F.exists(
        items,
        lambda e: (vkind(e) != "object") | (vkind(vget(e, "properties")) == "null")
        | (vget(e, "properties").isNotNull() & (vkind(vget(e, "properties")) != "object")),
    )
    labels = F.transform(
        items,
        lambda e: alert_label(
            F.when(vkind(vget(e, "properties", "headline")).isin("string", "number", "boolean"),
                   vget(e, "properties", "headline", as_type="string")),
            F.when(vkind(vget(e, "properties", "sent")).isin("string", "number", "boolean"),
                   vget(e, "properties", "sent", as_type="string")),
        ),
    )
    reason_text = F.coalesce(reason, F.lit("None"))
    status_text = F.coalesce(status.cast("string"), F.lit("None"))
    ok_text = (
        F.when(doc.isNull(), F.lit("Exception: response body is not a JSON object"))
        .when(fkind.isNull() | (fkind == "null"), F.lit(NO_ALERTS))
        .when(fkind != "array", F.lit("Exception: features is not a list"))
        .when(F.size(items) == 0, F.lit(NO_ALERTS))
        .when(bad_item, F.lit("Exception: feature without usable properties"))
        .otherwise(F.array_join(labels, LABEL_SEPARATOR))
    )
    return (
        F.when(kind == HTTP_ERROR, F.format_string("HTTPError: %s %s", status_text, reason_text))
        .when(kind == URL_ERROR, F.concat(F.lit("URLError: "), reason_text))
        .when(kind == ERROR, F.concat(F.lit("Exception: "), reason_text))
        .when(~status.eqNullSafe(200), F.concat(F.lit("Error: HTTP "), status_text))
        .otherwise(ok_text)
    )


def response_summaries(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id",
        response_text(F.col("kind"), F.col("status"), F.col("reason"), F.col("body")).alias("alerts"),
    )


def latest_responses(responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per exact point, its latest response at or before ``as_of`` (ties to
    the larger response_id), summarised."""
    eligible = responses.where(F.col("requested_at") <= utc(as_of))
    pick = eligible.groupBy(*POINT).agg(F.max(F.struct("requested_at", "response_id")).alias("m"))
    chosen = eligible.join(pick.select(F.col("m.response_id").alias("response_id")), "response_id", "left_semi")
    return chosen.select(*POINT, response_text(F.col("kind"), F.col("status"), F.col("reason"), F.col("body")).alias("alerts"))


def enrich_from_responses(locations: DataFrame, responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every locations row with the recorded response for its point."""
    out = at_points(locations, latest_responses(responses, as_of))
    return out.select(*LOCATION_COLUMNS, "alerts", utc(as_of).alias("queried_at"))


RESPONSE_SCHEMA = "latitude double, longitude double, kind string, status int, reason string, body string"


def lookup_enrich(
    locations: DataFrame,
    fetch: Callable[[float, float], tuple[str, int | None, str | None, str | None]],
    as_of: dt.datetime,
    partitions: int = 8,
) -> DataFrame:
    """Live enrichment: ``fetch(latitude, longitude)`` returns ``(kind,
    status, reason, body)`` and runs on executors, once per distinct point.

    ``partitions`` bounds how many lookups run at once. The function must not
    raise; a raised error is stored as an 'error' response. Task retries may
    repeat a lookup, which is harmless for read-only requests."""

    def run(batches):
        for pdf in batches:
            rows = []
            for lat, lon in zip(pdf["latitude"], pdf["longitude"]):
                try:
                    kind, status, reason, body = fetch(lat, lon)
                except Exception as exc:
                    kind, status, reason, body = ERROR, None, str(exc), None
                rows.append((lat, lon, kind, status, reason, body))
            yield pd.DataFrame(rows, columns=["latitude", "longitude", "kind", "status", "reason", "body"])

    points = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*POINT).distinct()
    fetched = points.repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)
    texts = fetched.select(*POINT, response_text(F.col("kind"), F.col("status"), F.col("reason"), F.col("body")).alias("alerts"))
    out = at_points(locations, texts)
    return out.select(*LOCATION_COLUMNS, "alerts", utc(as_of).alias("queried_at"))


# ------------------------------------------------------------ validation

LOCATIONS_CSV_REJECT = "_rejected_line"


def read_locations_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A header CSV of locations read with the declared schema: (rows,
    rejected lines). Postal codes stay text; spaces and case are kept."""
    schema = StructType(LOCATIONS.fields + [StructField(LOCATIONS_CSV_REJECT, StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", LOCATIONS_CSV_REJECT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = materialize(df, "locations-csv")
    good = df.where(F.col(LOCATIONS_CSV_REJECT).isNull()).drop(LOCATIONS_CSV_REJECT)
    bad = df.where(F.col(LOCATIONS_CSV_REJECT).isNotNull()).select(LOCATIONS_CSV_REJECT)
    return good, bad


def validate_locations(locations: DataFrame) -> DataFrame:
    """Distinct rows with how many copies the input holds and a status."""
    counted = locations.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lat, lon = F.col("latitude"), F.col("longitude")
    status = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinate"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("null_island"))
        .otherwise(F.lit("ok"))
    )
    return counted.withColumn("status", status)


def split_locations(spark: SparkSession, locations: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write 'ok' rows to the clean list and the rest to quarantine."""
    checked = validate_locations(locations)
    path = fresh_path(spark, "locations-checked")
    checked.write.parquet(path)
    checked = spark.read.parquet(path)
    checked.where(F.col("status") == "ok").drop("status", "copies").write.mode("append").parquet(clean_path)
    checked.where(F.col("status") != "ok").write.mode("append").parquet(quarantine_path)
    return checked


# ---------------------------------------------------------------- queries


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pin_utc(spark)
    return read_table(spark, data_dir, "locations"), good_snapshots(spark, data_dir)


def active_alert_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    _, snaps = _inputs(spark, data_dir)
    return active_alerts(snaps, as_of).select(
        "feed", "snapshot_id", "pos", "alert_id", "valid_from", "valid_to", "label", "has_geometry"
    )


def point_alert_pairs(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    locs, snaps = _inputs(spark, data_dir)
    locs = distinct_locations(locs).select("location_id", *POINT)
    points = locs.select(*POINT).distinct()
    matches = point_matches(points, active_alerts(snaps, as_of))
    out = at_points(locs, matches)
    return out.select("location_id", "latitude", "longitude", "feed", "pos", "alert_id")


def location_summaries(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    locs, snaps = _inputs(spark, data_dir)
    locs = distinct_locations(locs).select("location_id", *POINT)
    summary = summarise(point_matches(locs.select(*POINT).distinct(), active_alerts(snaps, as_of)), POINT)
    out = at_points(locs, summary)
    return out.select(
        "location_id",
        F.coalesce(F.col("alerts"), F.lit(NO_ALERTS)).alias("alerts"),
        F.coalesce(F.col("n_alerts"), F.lit(0)).cast("int").alias("n_alerts"),
    )


def enrich(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    locs, snaps = _inputs(spark, data_dir)
    rows = enrich_at(locs, active_alerts(snaps, as_of), as_of)
    return append_to_poll_log(spark, rows, fresh_path(spark, "poll-log"))


def response_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_summaries(read_table(spark, data_dir, "point_responses"))


def lookup_enrich_recorded(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    pin_utc(spark)
    rows = enrich_from_responses(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "point_responses"), as_of)
    return append_to_poll_log(spark, rows, fresh_path(spark, "poll-log"))


def points_to_look_up(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = read_table(spark, data_dir, "locations").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return locs.groupBy(*POINT).agg(F.countDistinct("location_id").alias("n_locations"))


def location_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_path(spark, "locations")
    checked = split_locations(spark, read_table(spark, data_dir, "locations"), base + "-clean", base + "-quarantine")
    return checked.select("location_id", "latitude", "longitude", "status", "copies")


def alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts whose area, in any occurrence, ever covered each
    location that has coordinates. Geometry occurrences are deduplicated per alert first
    and stored, so each snapshot is parsed once."""
    locs, snaps = _inputs(spark, data_dir)
    feats = alert_features(snaps).groupBy("alert_id", "polygons").agg(F.max(F.col("severity").isin(*SEVERE)).alias("severe"))
    feats = materialize(feats, "alert-areas")
    areas = feats.where(F.col("polygons").isNotNull()).select("alert_id", "polygons")
    severe = feats.groupBy("alert_id").agg(F.max("severe").alias("severe"))
    locs = distinct_locations(locs).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("location_id", *POINT)
    hits = match_points(locs.select(*POINT).distinct(), areas, POINT, ["alert_id"]).distinct()
    hits = hits.join(severe, "alert_id", "left")
    per_point = hits.groupBy(*POINT).agg(
        F.countDistinct("alert_id").alias("n_alerts"),
        F.countDistinct(F.when(F.col("severe"), F.col("alert_id"))).alias("n_severe"),
    )
    out = at_points(locs, per_point)
    return out.select(
        "location_id",
        F.coalesce(F.col("n_alerts"), F.lit(0)).alias("n_alerts"),
        F.coalesce(F.col("n_severe"), F.lit(0)).alias("n_severe"),
    )


def population_reach(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    locs, snaps = _inputs(spark, data_dir)
    alerts = active_alerts(snaps, as_of).where(F.col("polygons").isNotNull())
    locs = distinct_locations(locs)
    hits = match_points(locs.select("location_id", "population", *POINT), alerts, ["location_id", "population"], ["feed", "pos"])
    per = hits.groupBy("feed", "pos").agg(
        F.countDistinct("location_id").alias("n_locations"),
        F.sum(F.coalesce(F.col("population"), F.lit(0))).alias("population"),
    )
    out = alerts.select("feed", "pos", "alert_id").join(per, ["feed", "pos"], "left")
    return out.select(
        "feed", "pos", "alert_id",
        F.coalesce(F.col("n_locations"), F.lit(0)).alias("n_locations"),
        F.coalesce(F.col("population"), F.lit(0)).cast("bigint").alias("population"),
    )


def lookup_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable recorded response: ids it returned, ids the local match
    finds at the same point and time, and how many both hold."""
    _, snaps = _inputs(spark, data_dir)
    resp = read_table(spark, data_dir, "point_responses")
    doc = F.when(F.col("body").rlike(r"^[ \t\n\r]*\{"), F.try_parse_json("body"))
    used = resp.where((F.col("kind") == OK) & (F.col("status") == 200)).withColumn("_doc", doc)
    used = used.where(F.col("_doc").isNotNull() & (vkind(vget(F.col("_doc"), "features")) == "array")).cache()
    returned = used.select(
        "response_id", F.explode(vget(F.col("_doc"), "features").cast("array<variant>")).alias("f")
    ).where(vkind(F.col("f")) == "object")
    idv = vget(F.col("f"), "properties", "id")
    returned = returned.where(vkind(idv).isin("string", "number", "boolean")).select(
        "response_id", F.try_variant_get(idv, "$", "string").alias("alert_id")
    ).distinct()

    last = used.agg(F.unix_micros(F.max("requested_at"))).first()[0] or 0
    horizon = F.timestamp_micros(F.lit(last)) + F.expr("INTERVAL 1 DAY")
    intervals = snapshot_intervals(snaps.select("feed", "snapshot_id", "fetched_at", "ok"), horizon)
    force = materialize(in_force_at(intervals, used.select("response_id", "requested_at"), "response_id", "requested_at"), "in-force")
    pts = used.select("response_id", "requested_at", *POINT).join(force, "response_id")
    feats = alert_features(chosen_snapshots(snaps, force)).where(F.col("polygons").isNotNull())
    hits = match_points(pts, feats, ["response_id", "requested_at"], ["alert_id", "valid_from", "valid_to"], extra_keys=["snapshot_id"])
    local = hits.where(is_active(F.col("requested_at"))).select("response_id", "alert_id").distinct()

    both = returned.withColumn("_r", F.lit(1)).join(local.withColumn("_l", F.lit(1)), ["response_id", "alert_id"], "full")
    per = both.groupBy("response_id").agg(
        F.count("_r").alias("n_returned"), F.count("_l").alias("n_local"),
        F.count_if(F.col("_r").isNotNull() & F.col("_l").isNotNull()).alias("n_both"),
    )
    out = used.select("response_id").join(per, "response_id", "left")
    return out.select("response_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_returned", "n_local", "n_both")])


CHAIN_FIRST_DAY = dt.date(2025, 3, 1)
CHAIN_LAST_DAY = dt.date(2025, 4, 30)
CHAIN_HOUR = 12


def enrich_days(locations: DataFrame, snaps: DataFrame, first: dt.date, last: dt.date, hour: int) -> DataFrame:
    """Every locations row polled at ``hour`` UTC of each day, in one job:
    the snapshots in force at each poll time come from an interval equi-join.

    Each distinct point meets each distinct area once, whatever the number of
    days; only the pairs found are then joined with the times of their alerts."""
    spark = locations.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    ).select(F.to_timestamp(F.concat(F.col("day").cast("string"), F.lit(f" {hour:02d}:00:00"))).alias("queried_at"))
    horizon = utc(dt.datetime.combine(last, dt.time(hour)) + dt.timedelta(days=1))
    intervals = snapshot_intervals(snaps.select("feed", "snapshot_id", "fetched_at", "ok"), horizon)
    force = materialize(in_force_at(intervals, days.withColumn("t", F.col("queried_at")), "queried_at", "t"), "in-force")
    feats = alert_features(chosen_snapshots(snaps, force)).join(force, "snapshot_id")
    active = feats.where(is_active(F.col("queried_at")) & F.col("polygons").isNotNull())
    area = F.md5(F.to_json("polygons")).alias("area")
    alerts = materialize(active.select("queried_at", "feed", "pos", "label", area, "polygons"), "daily-alerts")
    areas = alerts.groupBy("area").agg(F.first("polygons").alias("polygons"))
    inside = match_points(locations.select(*POINT).distinct(), areas, POINT, ["area"])
    summary = summarise(inside.join(alerts.drop("polygons"), "area"), ["queried_at", *POINT]).drop("n_alerts")
    rows = locations.select(*LOCATION_COLUMNS, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_d")).select(
        *LOCATION_COLUMNS, F.to_timestamp(F.concat(F.col("_d").cast("string"), F.lit(f" {hour:02d}:00:00"))).alias("queried_at")
    )
    out = rows.join(summary, ["queried_at", *POINT], "left")
    return out.select(*LOCATION_COLUMNS, F.coalesce(F.col("alerts"), F.lit(NO_ALERTS)).alias("alerts"), "queried_at")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named like the input tables.

LOOKUP_POINTS_SQL = """
SELECT latitude, longitude, count(DISTINCT location_id) AS n_locations
FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
"""

LOCATION_VALIDATION_SQL = """
SELECT location_id, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
       WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
       WHEN latitude = 0 AND longitude = 0 THEN 'null_island'
       ELSE 'ok' END AS status,
  count(*) AS copies
FROM locations
GROUP BY location_id, city, state, postal_code, latitude, longitude, population
"""
