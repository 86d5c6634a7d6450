"""Whole jobs on the smallest table set, checked against brute-force
versions computed here, exact round trips and their own invariants."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from alertlake.functions.text import NO_ALERTS
from alertlake.plans import bronze, gold, polls, silver
from alertlake.plans.bronze import RecordStore, good_snapshots, run_ingest
from alertlake.session import fresh_path
from alertlake.sources.feed import classify_snapshots
from alertlake.sources.tables import FEED_SNAPSHOTS, LOCATIONS, read_table
from tests.test_operators import _brute_polys


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _files(root):
    out = set()
    for d, _, names in os.walk(root.replace("file:", "")):
        out.update(os.path.join(d, n) for n in names if not n.startswith(".") and not n.startswith("_"))
    return out


def test_ingest_counts_add_up_and_rerun_writes_nothing(spark, small):
    store = RecordStore(spark, fresh_path(spark, "store"), read_table(spark, small, "stored_objects"))
    snaps = good_snapshots(spark, small)
    first = run_ingest(spark, snaps, store).counts.toPandas()
    assert (first.saved + first.skipped + first.errors == first.total).all()
    before = _files(store.root)
    second = run_ingest(spark, snaps, store)
    after = _files(store.root)
    c = second.counts.toPandas()
    assert second.saved_count == 0 and (c.saved == 0).all()
    assert before == after
    assert c.set_index("snapshot_id").total.equals(first.set_index("snapshot_id").total)


def test_documents_are_stored_once(spark, small):
    store = RecordStore(spark, fresh_path(spark, "documents"))
    snaps = good_snapshots(spark, small)
    first = run_ingest(spark, snaps, store, sink="documents")
    assert first.saved_count == len(_files(store.root)) > 0
    assert run_ingest(spark, snaps, store, sink="documents").saved_count == 0


def test_negative_limit_is_refused(spark, small):
    store = RecordStore(spark, fresh_path(spark, "store"))
    with pytest.raises(ValueError):
        run_ingest(spark, good_snapshots(spark, small), store, limit=-1)


def test_limited_ingest_total_is_capped(spark, small):
    full = {r.snapshot_id: r.total for r in bronze.ingest_snapshot_counts(spark, small).collect()}
    lim = {r.snapshot_id: r.total for r in bronze.limited_ingest_counts(spark, small).collect()}
    assert lim == {k: min(10, v) for k, v in full.items()}


def test_gold_rerun_inserts_nothing_and_dedup_is_unique(spark, small):
    counts = gold.rerun_counts(spark, small).first()
    assert (counts.appended, counts.merged, counts.inserted) == (0, 0, 0)
    table = gold.dedup_load(spark, small)
    assert table.count() == table.select("record_id").distinct().count()
    src = gold.fingerprint_rows(spark, small)
    assert table.count() == src.select("record_id").distinct().count()


def test_empty_target_takes_every_row_as_new(spark, small):
    t = gold.GoldTable.fresh(spark)
    src = gold._prepared(spark, small)
    t.load(src.limit(0))
    counts = t.load(src)
    assert counts.appended == src.count() and counts.merged == 0


def test_point_matches_equal_brute_force(spark, small):
    _, snaps = silver._inputs(spark, small)
    alerts = silver.active_alerts(snaps, silver.AS_OF).where("polygons is not null").select("feed", "pos", "alert_id", "polygons").collect()
    locs = silver.distinct_locations(read_table(spark, small, "locations")).select("location_id", "latitude", "longitude").collect()
    want = set()
    for loc in locs:
        if loc.latitude is None or loc.longitude is None:
            continue
        for a in alerts:
            if _brute_polys(a.polygons, loc.longitude, loc.latitude):
                want.add((loc.location_id, a.feed, a.pos))
    got = {
        (r.location_id, r.feed, r.pos)
        for r in silver.point_alert_pairs(spark, small).where("feed is not null").collect()
    }
    assert got == want
    unmatched = silver.point_alert_pairs(spark, small).where("feed is null").select("location_id").collect()
    assert {r.location_id for r in unmatched} == {l.location_id for l in locs} - {w[0] for w in want}


def test_enrich_keeps_every_location_row(spark, small):
    out = silver.enrich(spark, small)
    assert out.count() == read_table(spark, small, "locations").count()
    assert out.where(F.col("alerts").isNull()).count() == 0


def test_preview_shows_stored_rows(spark, small):
    stored = silver.enrich(spark, small)
    shown, rows = silver.preview(stored, 5).collect(), sorted(stored.collect(), key=lambda r: r.location_id)
    assert [r.location_id for r in shown] == [r.location_id for r in rows[:5]] and all(r in rows for r in shown)


def test_live_lookup_keeps_failures_as_text(spark, small):
    def fetch(lat, lon):
        if lat > 40:
            raise RuntimeError("made-up failure for the test")
        if lat > 35:
            return ("http_error", 503, "Service Unavailable", None)
        return ("ok", 200, None, '{"features": [{"properties": {"headline": "H", "sent": "S"}}]}')

    locs = read_table(spark, small, "locations")
    out = silver.lookup_enrich(locs, fetch, silver.AS_OF, partitions=4).toPandas()
    assert len(out) == locs.count()
    for _, r in out.iterrows():
        if pd.isna(r.latitude) or pd.isna(r.longitude):
            assert r.alerts is None
        elif r.latitude > 40:
            assert r.alerts == "Exception: made-up failure for the test"
        elif r.latitude > 35:
            assert r.alerts == "HTTPError: 503 Service Unavailable"
        else:
            assert r.alerts == "H (sent: S)"


def test_lag_quantiles_within_rank_error(spark, sf):
    lags = (
        read_table(spark, sf, "location_polls")
        .where("queried_at is not null")
        .select(F.to_date("queried_at").alias("day"), polls.lag_seconds().alias("lag"))
        .toPandas()
    )
    q = polls.lag_quantiles(spark, sf).toPandas()
    assert len(q) == lags.day.nunique()
    for _, r in q.iterrows():
        v = lags[lags.day == r.day].lag
        n = len(v)
        assert r.n == n
        for p, x in ((0.5, r.p50), (0.95, r.p95)):
            assert (v < x).sum() <= p * n + 0.01 * n
            assert (v <= x).sum() >= p * n - 0.01 * n


def test_csv_round_trip_keeps_text(spark, small, tmp_path):
    locs = read_table(spark, small, "locations")
    path = str(tmp_path / "locations.csv")
    (locs.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    rows, rejects = silver.read_locations_csv(spark, path)
    assert rejects.count() == 0
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, locs.collect()), key=str)


def _sent_micros(text):
    # Exact instants only: seconds precision with Z or a +HH:MM offset.
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", text):
        return None
    try:
        stamp = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return round(stamp.timestamp() * 1_000_000)


def test_points_meet_areas_once_for_all_days(spark, monkeypatch):
    # one alert, made up for the test, that is served on three days and in force on two
    props = {"id": "a", "headline": "Flood", "sent": "2025-03-01T00:00:00Z", "effective": "2025-03-01T00:00:00Z", "expires": "2025-03-03T00:00:00Z"}
    square = {"type": "Polygon", "coordinates": [[[0, 0], [0, 2], [2, 2], [2, 0], [0, 0]]]}
    body = json.dumps({"features": [{"properties": props, "geometry": square}]})
    times = [dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    snaps = classify_snapshots(spark.createDataFrame([(i, "f", "p", t, t, 200, body) for i, t in enumerate(times)], FEED_SNAPSHOTS))
    places = [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 5.0, 5.0), (4, None, None)]
    locations = spark.createDataFrame([(i, "c", "s", "0", y, x, 1) for i, y, x in places], LOCATIONS)
    met, match = [], silver.match_points
    monkeypatch.setattr(silver, "match_points", lambda points, *rest, **named: met.append(points.dropna().count()) or match(points, *rest, **named))
    rows = silver.enrich_days(locations, snaps, times[0].date(), times[2].date(), 12).collect()
    assert met == [2]
    under = {(r.location_id, r.queried_at.day) for r in rows if r.alerts != NO_ALERTS}
    assert len(rows) == 12 and under == {(1, 1), (1, 2), (2, 1), (2, 2)}
