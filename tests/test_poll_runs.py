"""Runs with schemas of their own are one log, and load as one."""

import datetime as dt

from alertlake.plans.gold import GoldTable, fingerprinted
from alertlake.sources.poll_runs import read_poll_runs


def test_runs_with_different_columns_and_types_load_as_one_log(spark, tmp_path):
    """Made-up runs: numeric postal codes without population, all columns in another order, and codes as fractions."""
    at, late = dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 2, 12)
    runs = {
        "a": ([(1, "Ayer", "MA", 1432, 42.5, -71.5, "None", at), (1, "Ayer", "MA", 1432, 42.5, -71.5, "None", at), (2, "X", None, None, None, None, None, None)],
              "location_id long, city string, state string, postal_code int, latitude double, longitude double, alerts string, queried_at timestamp"),
        "b": ([(None, "01432", late, "None", 1, "Ayer", "MA", 42.5, -71.5, "x"), (None, "01432", at, "None", 1, "Ayer", "MA", 42.5, -71.5, "x")],
              "population long, postal_code string, queried_at timestamp, alerts string, location_id int, city string, state string, latitude double, longitude double, extra string"),
        "c": ([(3, 98101.0, 7.0)], "location_id long, postal_code double, population double"),
    }
    for name, (rows, schema) in runs.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
    paths = [str(tmp_path / name) for name in runs]
    log = read_poll_runs(spark, paths)
    codes = sorted((r.location_id, r.postal_code or "", r.population or 0) for r in log.collect())
    assert codes == [(1, "01432", 0)] * 4 + [(2, "", 0), (3, "98101", 7)]
    table = GoldTable.fresh(spark)
    assert table.load(fingerprinted(log)).inserted == 6
    assert table.load(fingerprinted(read_poll_runs(spark, paths[::-1]))).inserted == 0
    ids = [r.record_id for r in table.read().where("location_id = 1 and event_date = '2025-03-01'").collect()]
    assert len(ids) == 3 and len(set(ids)) == 1  # equal rows share an id, whichever run wrote them
