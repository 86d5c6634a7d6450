"""Physical plans: the properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from alertlake.plans import gold, polls, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(data_root):
    import os

    return os.path.join(data_root, "sf0.001")


def test_point_match_is_an_equi_join(spark, tiny):
    plan = _plan(silver.point_alert_pairs(spark, tiny))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_enrichment_stays_in_the_jvm(spark, tiny):
    plan = _plan(silver.enrich_at(
        silver.read_table(spark, tiny, "locations"),
        silver.active_alerts(silver._inputs(spark, tiny)[1], silver.AS_OF),
        silver.AS_OF,
    ))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_late_arrival_check_prunes_target_dates(spark, tiny):
    table = gold.GoldTable.fresh(spark)
    table.load(gold._prepared(spark, tiny, gold.INCREMENTAL_CUTOFF))
    src = gold._prepared(spark, tiny).withColumn(gold.ROUTE, gold.route(table.high_water_mark()))
    late = table.late_arrivals(src.where(F.col(gold.ROUTE) == "overlap"))
    plan = _plan(late)
    target = [line for line in plan.split("\n") if "ReadSchema: struct<record_id:string>" in line]
    assert target and "PartitionFilters: [" in target[0]
    assert "event_date" in target[0].split("PartitionFilters: [", 1)[1]


def test_poll_reports_scan_only_needed_columns(spark, tiny):
    plan = _plan(polls.arrival_lag(spark, tiny))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "alerts" not in schema and "city" not in schema


def test_only_chosen_snapshots_are_parsed(spark, tiny):
    read = silver.active_alerts(silver._inputs(spark, tiny)[1], silver.AS_OF).inputFiles()
    assert read and all("chosen-snapshots" in path for path in read)


def test_a_run_reads_only_its_own_days_of_the_store(spark, tiny):
    from alertlake.plans import bronze
    from alertlake.session import fresh_path

    store = bronze.RecordStore(spark, fresh_path(spark, "store"))
    run = bronze.run_ingest(spark, bronze.good_snapshots(spark, tiny), store)
    day = run.records.selectExpr("concat(alert_year, alert_month, alert_day)").first()[0]
    plan = _plan(store.keys([day]))
    assert "PartitionFilters: [(concat(alert_year" in plan
    held = store.keys([day]).collect()
    assert 0 < len(held) < run.saved_count and all(r.object_key.replace("/", "").startswith("weather-alerts" + day) for r in held)
