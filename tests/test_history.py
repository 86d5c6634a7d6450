"""The alert history, batch counts and quarantine against plain Python."""

import json
import os

import pytest

from alertlake.plans import bronze
from tests import plain_feed as plain


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _leaves(value, path=()):
    """Leaves that are not null; a list is one leaf."""
    if isinstance(value, dict):
        return {k: v for key, inner in value.items() for k, v in _leaves(inner, (*path, key)).items()}
    return {} if value is None else {"_".join(path): json.dumps(value)}


def _expected_history(folder):
    records = {}
    for snap in plain.ok_snapshots(folder):
        for _, alert_id, feature in snap.alerts:
            records.setdefault(alert_id, []).append((snap.fetched_at, _leaves(feature), feature.get("properties") or {}))
    out = {}
    for alert_id, rows in records.items():
        versions = []
        for at, leaves, props in rows:
            if not versions or versions[-1][0] != leaves:
                versions.append([leaves, at, 0, *(plain.text(props.get(k)) for k in ("event", "severity", "headline"))])
            versions[-1][2] += 1
        for i, (_, at, n, *texts) in enumerate(versions):
            out[alert_id, i + 1] = (at, versions[i + 1][1] if i + 1 < len(versions) else None, n, *texts)
    return out


def test_quarantine_holds_what_the_good_records_lack(spark, folder):
    rows = bronze.quarantine_items(spark, folder).collect()
    snaps = plain.ok_snapshots(folder)
    assert len([r for r in rows if r.pos is not None]) == sum(s.invalid for s in snaps)
    assert {r.reason for r in rows if r.pos is not None} <= {"feature_not_object", "properties_null", "properties_not_object"}
    reason = lambda r: "snapshot_status" if r["http_status"] != 200 else "snapshot_unparseable"
    all_reasons = {r["snapshot_id"]: reason(r) for r in plain.table(folder, "feed_snapshots")}
    bad = [(r.snapshot_id, r.reason) for r in rows if r.pos is None]
    assert sorted(bad) == sorted((k, v) for k, v in all_reasons.items() if k not in {s.snapshot_id for s in snaps})
