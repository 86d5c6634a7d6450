"""Column expressions on small rows built here, odd values included."""

import hashlib
import json


from pyspark.sql import functions as F

from alertlake.functions.hashing import content_hash
from alertlake.functions.json_text import json_leaves
from alertlake.functions.text import alert_label, safe_id
from alertlake.functions.time import download_stamp, strict_instant, wall_clock


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_wall_clock_drops_offset_and_rejects_odd_forms(spark):
    texts = [
        "2025-06-08T23:30:00", "2025-06-08T23:30:00Z", "2025-06-08T23:30:00-05:00",
        "2025-06-08T23:30:00+10:00", "2025-06-08T23:30:00+1000", "2025-6-8T3:5:0",
        "2025-06-08T23:30:00-0500", "2025-06-08T23:30:00.123Z", "2025-06-08T23:30-05:00",
        "2025-06-08", "2025-02-30T10:00:00", "", " 2025-06-08T23:30:00", None,
    ]
    got = [None if v is None else v.strftime("%Y-%m-%d %H:%M:%S") for v in _one_col(spark, texts, wall_clock)]
    ok = "2025-06-08 23:30:00"
    assert got == [ok, ok, ok, ok, ok, "2025-06-08 03:05:00", None, None, None, None, None, None, None, None]


def test_strict_instant_applies_offset(spark):
    got = _one_col(spark, ["2025-03-01T10:00:00-05:00", "2025-03-01T10:00:00Z", "2025-03-01T10:00:00", "x"], strict_instant)
    assert [None if v is None else v.strftime("%Y-%m-%d %H:%M") for v in got] == [
        "2025-03-01 15:00", "2025-03-01 10:00", None, None,
    ]


def test_labels_default_missing_parts(spark):
    df = spark.createDataFrame([(" Storm ", "2025-01-01T00:00:00-05:00"), (None, None), ("", "x")], "h string, s string")
    got = [r[0] for r in df.select(alert_label(F.col("h"), F.col("s"))).collect()]
    assert got == [" Storm  (sent: 2025-01-01T00:00:00-05:00)", "No headline (sent: N/A)", " (sent: x)"]


def test_safe_id_replaces_both_slashes_only(spark):
    assert _one_col(spark, ["a/b\\c:d.E f"], safe_id) == ["a_b_c:d.E f"]


def test_list_text_rules(spark):
    raws = ['["a", "b"]', "[1, 2.0, -3.5]", "[true, false]", "[]", '["a", null]', "[[1], [2]]", '[{"k": 1}]', '["x", 1, true]']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    out = df.orderBy("i").select(json_leaves("raw")[0]["value_text"].alias("t")).collect()
    got = [r[0] for r in out]
    assert got[0] == "a, b"
    assert got[1] == "1, 2.0, -3.5"
    assert got[2] == "True, False"
    assert json.loads(got[3]) == []
    assert json.loads(got[4]) == ["a", None]
    assert json.loads(got[5]) == [[1], [2]]
    assert json.loads(got[6]) == [{"k": 1}]
    assert got[7] == "x, 1, True"


def test_list_text_keeps_numbers_as_written(spark):
    df = spark.createDataFrame([("[-3.5e2, 1.50, 12345678901234567890.5]",)], "raw string")
    assert df.select(json_leaves("raw")[0]["value_text"]).first()[0] == "-3.5e2, 1.50, 12345678901234567890.5"


def _expected_id(value) -> str:
    text = json.dumps(value, sort_keys=True, ensure_ascii=True, separators=(", ", ": "))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def test_content_hash_is_canonical(spark):
    # Made-up alert bodies: the same value written with different key order
    # and spacing, plus non-ASCII text and a character outside the BMP.
    a = '{"type":"Feature","properties":{"b":[1,2],"a":"Zürich"},"x":null}'
    b = '{ "x" : null , "properties" : { "a" : "Zürich" , "b" : [ 1 , 2 ] } , "type" : "Feature" }'
    c = '{"e": "\U0001F600", "n": true, "z": 1.5}'
    got = _one_col(spark, [a, b, c], content_hash)
    assert got[0] == got[1] == _expected_id(json.loads(a))
    assert got[2] == _expected_id(json.loads(c))
    assert all(len(v) == 16 for v in got)


def test_download_stamp_drops_zero_fraction(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2025-03-01 15:54:59' AS t UNION ALL SELECT TIMESTAMP'2025-03-01 15:54:59.120000'"
    )
    got = sorted(r[0] for r in df.select(download_stamp(F.col("t"))).collect())
    assert got == ["2025-03-01T15:54:59.120000Z", "2025-03-01T15:54:59Z"]
