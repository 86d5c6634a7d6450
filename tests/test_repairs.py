"""Repaired polls against plain Python."""

import os
from collections import Counter

import pytest

from alertlake.plans import repairs
from alertlake.plans.bronze import good_snapshots
from alertlake.plans.polls import dedup_polls
from alertlake.session import fresh_path
from tests import plain_feed as plain


def _alerts(snaps, longitude, latitude, at):
    latest = {s.feed: s for s in snaps if at and s.fetched_at <= at}
    if not latest or longitude is None or latitude is None:
        return None
    labels = []
    for feed in sorted(latest):
        for _, _, feature in latest[feed].alerts:
            begin, end = plain.validity(feature)
            if begin and begin <= at and (end is None or at < end) and plain.covers(feature, longitude, latitude):
                labels.append(plain.label(feature))
    return "; ".join(labels) or "No alerts"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_failed_polls_get_what_the_feed_shows(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    snaps, polls = plain.ok_snapshots(folder), set()
    for row in plain.table(folder, "location_polls"):
        polls.add(tuple(plain.naive(v) if k == "queried_at" else v for k, v in row.items() if k != "landed_at"))
    want = Counter()
    for place, _, _, _, latitude, longitude, _, text, at in polls:
        if text is None or text.startswith(("Error: ", "HTTPError: ", "URLError: ", "Exception: ")):
            want[place, latitude, longitude, at, text, _alerts(snaps, longitude, latitude, at)] += 1
    log = fresh_path(spark, "poll-log")
    rows = repairs.repair_polls(dedup_polls(spark, folder), good_snapshots(spark, folder), log).collect()
    got = Counter((r.location_id, r.latitude, r.longitude, plain.naive(r.queried_at), r.failure, r.alerts) for r in rows)
    assert got == want and len({k[5] for k in got}) > 2
    assert spark.read.parquet(log).count() == sum(r.alerts is not None for r in rows)
