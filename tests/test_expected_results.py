"""Expected results of feed, ingest and matching queries, from plain Python over whole tables."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from alertlake.plans import bronze, silver
from tests import plain_feed as plain
from tests.test_repairs import _alerts

AS_OF = dt.datetime(2025, 4, 15, 12)
CLOCK = re.compile(r"(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z?(\+.*|-[^-+]*:[^-+]*)?")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, plain.ok_snapshots(folder)


def _event_time(feature):
    for name in ("effective", "onset", "sent"):
        value = (feature.get("properties") or {}).get(name)
        match = CLOCK.fullmatch(value) if type(value) is str else None
        try:
            if match:
                return dt.datetime.strptime(match[1], "%Y-%m-%dT%H:%M:%S"), name
        except ValueError:
            pass
    return bronze.RUN_TS, "clock"


def _key(alert_id, feature):
    return f"weather-alerts/{_event_time(feature)[0]:%Y/%m/%d/%H}/alert_{re.sub(r'[/\\]', '_', alert_id)}.json"


def _features(snaps):
    return {(s.snapshot_id, pos): (s, alert_id, feature) for s in snaps for pos, alert_id, feature in s.alerts}


def test_alerts_in_force_and_the_summary_of_every_location(spark, tables):
    folder, snaps = tables
    latest = {s.feed: s for s in snaps if s.fetched_at <= AS_OF}
    active = set()
    for s in latest.values():
        for pos, alert_id, feature in s.alerts:
            begin, end = plain.validity(feature)
            if begin and begin <= AS_OF and (end is None or AS_OF < end):
                active.add((s.feed, s.snapshot_id, pos, alert_id, plain.label(feature)))
    assert {(r.feed, r.snapshot_id, r.pos, r.alert_id, r.label) for r in silver.active_alert_rows(spark, folder).collect()} == active
    places = plain.table(folder, "locations")
    want = Counter((p["location_id"], _alerts(snaps, p["longitude"], p["latitude"], AS_OF) or "No alerts", AS_OF) for p in places)
    assert Counter((r.location_id, r.alerts, plain.naive(r.queried_at)) for r in silver.enrich(spark, folder).collect()) == want
    assert {(r.location_id, r.alerts) for r in silver.location_summaries(spark, folder).collect()} == {k[:2] for k in want}


def test_exposure_counts_each_alert_that_ever_covered_a_place(spark, tables):
    folder, snaps = tables
    areas, severe = {}, set()
    for _, alert_id, feature in _features(snaps).values():
        areas.setdefault(alert_id, {})[str(feature.get("geometry"))] = feature
        if (feature.get("properties") or {}).get("severity") in ("Severe", "Extreme"):
            severe.add(alert_id)
    want = {}
    for p in plain.table(folder, "locations"):
        point = p["longitude"], p["latitude"]
        if None in point:
            continue
        hit = {a for a, shapes in areas.items() if any(plain.covers(f, *point) for f in shapes.values())}
        want[p["location_id"]] = len(hit), len(hit & severe)
    assert {r.location_id: (r.n_alerts, r.n_severe) for r in silver.alert_exposure(spark, folder).collect()} == want


def test_lookups_and_the_feed_compared(spark, tables):
    folder, snaps = tables
    want = {}
    for r in plain.table(folder, "point_responses"):
        try:
            features = json.loads(r["body"] or "").get("features") if r["kind"] == "ok" and r["status"] == 200 else None
        except (ValueError, AttributeError):
            continue
        if isinstance(features, list):
            props = [f.get("properties") or {} for f in features if isinstance(f, dict)]
            returned = {str(p["id"]) for p in props if isinstance(p.get("id"), (str, int, float))}
            at, local = plain.naive(r["requested_at"]), set()
            for s in {s.feed: s for s in snaps if s.fetched_at <= at}.values():
                for _, alert_id, feature in s.alerts:
                    begin, end = plain.validity(feature)
                    if begin and begin <= at and (end is None or at < end) and plain.covers(feature, r["longitude"], r["latitude"]):
                        local.add(alert_id)
            want[r["response_id"]] = len(returned), len(local), len(returned & local)
    assert {r.response_id: tuple(r)[1:] for r in silver.lookup_parity(spark, folder).collect()} == want and want
