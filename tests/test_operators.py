"""Relational operators against brute-force versions on rows built here."""

import random

import pandas as pd
from pyspark.sql import functions as F

from alertlake.operators.components import connected_components
from alertlake.operators.sequence import previous_value


def _brute_ring(ring, x, y):
    inside = False
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            inside = not inside
    return inside


def _brute_polys(polys, x, y):
    return any(_brute_ring(p[0], x, y) and not any(_brute_ring(h, x, y) for h in p[1:]) for p in polys)


SQUARE_WITH_HOLE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                    [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
TRIANGLE = [[[10.0, 10.0], [13.0, 10.0], [10.0, 13.0], [10.0, 10.0]]]


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(80)]
    # A long chain, a self loop and a repeated edge.
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 90)] + [("n005", "n005"), ("n001", "n002"), ("n002", "n001")]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(spark, ndf, edf).collect()}
    assert got == _brute_components(nodes, edges)


def test_previous_value_matches_shift_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = [("hot", i, f"v{rng.randint(0, 3)}") for i in range(0, 500, 3)]
    rows += [(f"k{j}", i, None if i % 7 == 0 else f"v{i % 2}") for j in range(5) for i in range(0, 60, 11)]
    df = spark.createDataFrame(rows, "key string, t int, value string")
    out = previous_value(df, "key", "t", "value", F.floor(F.col("t") / 50), out="prev").toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "t", "value"]).sort_values(["key", "t"])
    pdf["want"] = pdf.groupby("key")["value"].shift(1)
    pdf["first"] = pdf.groupby("key").cumcount() == 0
    merged = out.merge(pdf, on=["key", "t"])
    assert len(merged) == len(rows)
    for _, r in merged.iterrows():
        assert (r["prev"] if isinstance(r["prev"], str) else None) == (r["want"] if isinstance(r["want"], str) else None)
        assert bool(r["_has_previous"]) == (not r["first"])


def test_a_long_chain_of_shuffled_ids_becomes_one_component(spark):
    ids = list(range(5000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 9000]], "node long")
    got = {r["node"]: r["component"] for r in connected_components(spark, nodes, edges).collect()}
    assert got == {**dict.fromkeys(ids, 0), 9000: 9000}
