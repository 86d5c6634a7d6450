"""The feed read in plain Python, to state expected results independently."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from tests.test_operators import _brute_polys


class Written(str):
    """A number as written."""


@dataclass
class Snapshot:
    snapshot_id: int
    feed: str
    fetched_at: dt.datetime
    landed_at: dt.datetime
    alerts: list[tuple[int, str, dict]] = field(default_factory=list)  # valid ones: pos, alert_id, feature
    invalid: int = 0


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def naive(moment: dt.datetime | None) -> dt.datetime | None:
    return moment if moment is None or moment.tzinfo is None else moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _dump(value) -> str:
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {_dump(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_dump, value)) + "]"
    return str(value) if isinstance(value, Written) else json.dumps(value)


def alert_id(feature: dict) -> str:
    known = (feature.get("properties") or {}).get("id")
    if known not in (None, "") and not isinstance(known, (dict, list)):
        return str(known)
    return hashlib.sha256(_dump(feature).encode()).hexdigest()[:16]


def ok_snapshots(folder: str) -> list[Snapshot]:
    """Good snapshots by fetch time and id, each once."""
    out = {}
    for row in table(folder, "feed_snapshots"):
        if row["http_status"] != 200 or row["snapshot_id"] in out:
            continue
        try:
            body = json.loads(row["body"] or "", parse_int=Written, parse_float=Written)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        snap = Snapshot(row["snapshot_id"], row["feed"], naive(row["fetched_at"]), naive(row["landed_at"]))
        features = body.get("features")
        for pos, feature in enumerate(features if isinstance(features, list) else []):
            if isinstance(feature, dict) and isinstance(feature.get("properties", {}), dict):
                snap.alerts.append((pos, alert_id(feature), feature))
            else:
                snap.invalid += 1
        out[snap.snapshot_id] = snap
    return sorted(out.values(), key=lambda s: (s.fetched_at, s.snapshot_id))


def instant(text) -> dt.datetime | None:
    if isinstance(text, Written) or not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text):
        return None
    try:
        return naive(dt.datetime.fromisoformat(text.replace("Z", "+00:00")))
    except ValueError:
        return None


def validity(feature: dict) -> tuple[dt.datetime | None, dt.datetime | None]:
    props = feature.get("properties") or {}
    begins = [t for t in (instant(props.get(k)) for k in ("effective", "onset", "sent")) if t]
    return (begins[0] if begins else None), instant(props.get("expires"))


def covers(feature: dict, longitude: float, latitude: float) -> bool:
    shape = feature.get("geometry") or {}
    polygons = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}.get(shape.get("type"), lambda c: [])(shape.get("coordinates"))
    return _brute_polys([[[(float(x), float(y)) for x, y in ring] for ring in p] for p in polygons], longitude, latitude)


def text(value) -> str | None:
    """A property as text; None for null, lists and objects."""
    return None if value is None or isinstance(value, (dict, list)) else str(value)


def label(feature: dict) -> str:
    props = feature.get("properties") or {}
    headline, sent = text(props.get("headline")), text(props.get("sent"))
    return f"{'No headline' if headline is None else headline} (sent: {'N/A' if sent is None else sent})"
