"""How quality filters interact: what each removes, alone and after others.

Each document has a mask, one bit for each filter that it fails. All that the
audit needs is how many documents each part of the corpus has of each mask, so
the corpus is read once and the rest works on those few counts.

With n filters there are 2**n sets of active ones. A walk in Gray-code order
visits each by switching one filter on or off: every mask keeps the number of
active filters that it fails, and only masks whose number leaves or reaches 0
change the running survivors. Any step of any order of filters is then the
difference of two stored sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.session import materialize
from alertlake.sources.tables import table_path

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
#: What is counted of each mask: all documents, good ones and toxic ones.
COUNTS = ["n", "good", "toxic"]
STEP_COLUMNS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures() -> dict[str, Column]:
    """Filters that look at one text, each true where the column ``text`` fails:
    A few words, B repeated words, C capitals, D symbols. ``words`` are those of the text."""
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": n < MIN_WORDS,
        "B": 100 * distinct.cast("long") < MIN_DISTINCT_PERCENT * n,
        "C": 100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents of each language and mask, over
    the filters of ``text_failures`` and E, which all but the first of equal texts fail.

    A null text is empty, a null language the part ``''``. The first is the row
    with the lowest ``doc_id``; of rows that share it, one. Rows without an id
    have no label and come first only where no equal text has an id. A document
    is good or toxic if any of its rows in ``labels`` says so."""
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures().values())), F.lit(0))
    rows = materialize(rows.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("text_hash")), "failed-filters")

    marked = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    with_id = rows.where("doc_id is not null").join(marked, "doc_id", "left")
    rows = with_id.unionByName(rows.where("doc_id is null"), allowMissingColumns=True).select(
        "doc_id", "part", "mask", "text_hash", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    counts = [F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    # Equal texts fail the same other filters, so those that fail E are all but the firsts.
    firsts = rows.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "mask", "good", "toxic")).alias("r"))
    every = rows.groupBy("part", "mask").agg(*counts)
    first = firsts.select("r.*").groupBy("part", "mask").agg(*counts)
    later = every.unionByName(first.select("part", "mask", *((-F.col(c)).alias(c) for c in COUNTS)))
    later = later.withColumn("mask", F.col("mask") + (1 << len(text_failures())))
    return first.unionByName(later).groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each set of active filters. ``cells`` has a row of counts for
    each mask; the result has one for each set, bit i standing for filter i."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), int)
    alive, active = cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = alive
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        fails = masks & switched > 0
        if active & switched:
            alive = alive - cells[fails & (failures == 0)].sum(axis=0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            alive = alive + cells[fails & (failures == 0)].sum(axis=0)
        states[active] = alive
    return states


def order_steps(cells: np.ndarray, filters: str) -> Iterator[tuple]:
    """A row for each step of each order of the filters, as in ``STEP_COLUMNS`` after the part."""
    states, full = survivors(cells), len(cells) - 1
    total = {f: 0 for f in filters}
    steps = []
    for order in permutations(range(len(filters))):
        active = 0
        for step, i in enumerate(order, 1):
            lost = states[active] - states[active | 1 << i]
            active |= 1 << i
            total[filters[i]] += int(lost[0])
            fails = states[0][0] - states[1 << i][0]
            alone = states[full ^ 1 << i][0] - states[full][0]
            steps.append(("".join(filters[j] for j in order), step, states[active][0], lost[0], fails - lost[0], alone, lost[1], lost[2]))
    for row in steps:
        yield *row, total[row[0][row[1] - 1]]


def filter_interactions(masks: DataFrame, filters: str) -> DataFrame:
    """Each step of each order of ``filters`` in each part of the corpus.

    ``masks`` has ``part``, ``mask`` and the counts ``n``, ``good`` and ``toxic``;
    bit i of a mask stands for the i-th letter of ``filters``. Of a step, ``kept``
    documents remain and ``removed`` go, ``good_lost`` and ``toxic_lost`` of them
    labelled so; ``redundant`` ones fail the filter too but went before;
    ``unique_fails`` fail no other filter. ``shapley`` is what the filter removes
    in all orders together. No part, no row."""

    def steps(cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
        np.add.at(table, cells["mask"].to_numpy(), cells[COUNTS].to_numpy())
        out = pd.DataFrame(order_steps(table, filters), columns=[c.split()[0] for c in STEP_COLUMNS.split(", ")[1:]])
        out.insert(0, "part", cells["part"].iloc[0])
        return out

    summed = masks.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return summed.groupBy("part").applyInPandas(steps, STEP_COLUMNS)


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of five filters over the table ``documents``, by language."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return filter_interactions(failed_filters(docs, labels), "ABCDE")
