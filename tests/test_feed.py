import datetime as dt

from alertlake.functions.canonical_json import content_id
from alertlake.operators.identity import with_alert_id
from alertlake.plans.bronze import features_with_identity, good_snapshots
from alertlake.sources.feed import unnest_features
from alertlake.sources.tables import FEED_SNAPSHOTS

WITHOUT_ID = '{"properties": {"b": 1.50, "a": "x"}}'


def landed(spark, folder, bodies):
    at = dt.datetime(2025, 3, 1)
    rows = [(i, "f", "p", at, at, 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, FEED_SNAPSHOTS).write.parquet(f"{folder}/feed_snapshots.parquet")
    return str(folder)


def test_bodies_are_parsed_once_and_not_shuffled_to_find_copies(spark, tmp_path):
    alerts = features_with_identity(spark, landed(spark, tmp_path, ["{}"]))
    plan = alerts.select("alert_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(body") == 1
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan.split("LeftAnti")[0]


def test_ids_of_alerts_without_one_come_from_their_text_as_written(spark, tmp_path):
    bodies = [f'{{"features": [{WITHOUT_ID}, {{"properties": {{"id": "own"}}}}, 7]}}', '{"features": []}', '{"features": null}', "[1]", None]
    snaps = good_snapshots(spark, landed(spark, tmp_path, bodies))
    for exact in (False, True):
        alerts = with_alert_id(unnest_features(snaps, exact=exact).where("valid"))
        assert [r[0] for r in alerts.orderBy("pos").select("alert_id").collect()] == [content_id(WITHOUT_ID), "own"]
