"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

1. Every text becomes the set of hashes of its word shingles. Texts with equal
   sets are one class, compared once.
2. One hash function orders the shingles, so the lowest values of a set are its
   bottom-k sketch. Inverted lists, keyed by neighbouring values that a sketch
   retains, bring together sets whose sketches overlap. A list's members meet
   in the group named for its smallest member.
3. Inside a group the bottom-k sketch of two sets' union estimates their
   similarity; pairs near or above the threshold are confirmed on the full
   sets. A group returns the links of a spanning forest and never its pairs.
4. Connected components join the links of all groups.

A group that is too large for one task is cut into blocks. First each block is
compared in itself and with the group's smallest member, which joins most near
copies. Only texts outside the group's largest component are then sent to its
other blocks, where texts that are joined already are not compared again. So a
group of near copies costs in proportion to its size, and every pair that could
add a link is still looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.text import LOWER, runs, text_slices, word_hashes, words
from alertlake.operators.components import connected_components
from alertlake.session import materialize
from alertlake.sources.tables import table_path

#: Lowest values of a set that make up its sketch.
SKETCH = 128
#: Neighbouring values among the lowest so many key the inverted lists. Two
#: sets with a similarity of 0.8 share no list about twice in 100,000 times.
LISTED = 16
#: The estimate may lie this far below the threshold: five standard deviations at 0.8.
MARGIN = 0.18
#: Most rows of a block, and most shingles of all its rows.
BLOCK_ROWS = 500
BLOCK_SHINGLES = 4_000_000


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of a batch with the sorted distinct shingle hashes of their column ``text``.

    A-Z are lower-cased. A text of fewer than ``width`` words has its whole
    word sequence as one shingle; without words the set is empty."""
    for rows, data, offsets in text_slices(batch, "text"):
        data = LOWER[data]
        start, end, row = words(data, offsets)
        hashes = word_hashes(data, start, end)
        all_runs = runs(hashes, width)
        bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                sets.append(np.unique(all_runs[a : b - width + 1]))
            else:
                sets.append(runs(hashes[a:b], b - a) if b > a else hashes[:0])
        yield rows, sets


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, width):
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([runs(s[:LISTED], 2).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys"],
                )

    return sketch


def _full_sets(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, width):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("groups"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "groups", "shingles"],
                )

    return full


def estimates(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch with each row of ``others``: the share
    of common values among the lowest values of both. Rows are sorted; places
    that a small set leaves empty hold values with the top bit set."""
    k = len(sketch)
    both = np.concatenate((np.broadcast_to(sketch, others.shape), others), axis=1)
    both.sort(axis=1)
    common = both[:, 1:] == both[:, :-1]
    rank = np.arange(2, 2 * k + 1) - np.cumsum(common, axis=1)
    lowest = (rank <= k) & (both[:, 1:] < EMPTY)
    distinct = 1 + (lowest & ~common).sum(axis=1)
    return (lowest & common).sum(axis=1) / distinct


#: Sketch values keep 63 bits; larger values mark empty places.
EMPTY = np.uint64(1 << 63)


def spanning_links(parts: np.ndarray, sets: list[np.ndarray], block: np.ndarray, across: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(part, root)`` links joining the parts of all sets with a similarity of
    ``percent`` or more, directly or over others. Sets of one part are joined
    from the start. With ``across``, only pairs of different blocks are compared."""
    n, size = len(parts), np.array([len(s) for s in sets])
    sketch = EMPTY + np.arange(n * SKETCH, dtype=np.uint64).reshape(n, SKETCH)
    for row, values in zip(sketch, sets):
        low = values[:SKETCH] >> np.uint64(1)
        row[: len(low)] = low
    names, first, part = np.unique(parts, return_index=True, return_inverse=True)
    root = first[part]
    for i in range(n - 1):
        j = np.arange(i + 1, n)
        fit = (root[j] != root[i]) & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]))
        if across:
            fit &= block[j] != block[i]
        j = j[fit]
        if len(j):
            j = j[estimates(sketch[i], sketch[j]) >= percent / 100 - MARGIN]
        for other in j:
            if root[other] == root[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[other], assume_unique=True))
            if 100 * shared >= percent * (size[i] + size[other] - shared):
                low, high = sorted((root[i], root[other]))
                root[root == high] = low
    linked = root[first] != first
    return names[linked], parts[root[first[linked]]]


def _links(percent: int):
    def links(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        parts, block = rows.column("part").to_numpy(), rows.column("block").to_numpy()
        src, dst = spanning_links(parts, sets, block, key[1].as_py() != key[2].as_py(), percent)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return links


def _blocks(room: Column) -> Column:
    return F.ceil(room / BLOCK_SHINGLES).cast("int")


def _linked(cells: DataFrame, percent: int) -> DataFrame:
    return cells.groupBy("head", "low", "high").applyInArrow(_links(percent), "src long, dst long")


def links_within_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links found inside the blocks of each group, whose smallest member is in all of them.

    ``sets`` has ``doc_id``, ``shingles`` and ``groups``, the ``head`` and number of ``blocks`` of each group."""
    every = F.sequence(F.lit(0), F.col("g.blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("g.blocks")).cast("int"))
    cells = (
        sets.select("doc_id", "shingles", F.explode("groups").alias("g"))
        .select("shingles", F.col("doc_id").alias("part"), "g.head", F.explode(F.when(F.col("doc_id") == F.col("g.head"), every).otherwise(own)).alias("block"))
    )
    return _linked(cells.withColumns({"low": F.col("block"), "high": F.col("block")}), percent)


def links_across_blocks(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links between components that meet in one group of several blocks.

    ``members`` has ``head``, ``doc_id``, its ``component`` so far and the ``room`` that it takes. Texts of the
    group's largest component fill blocks that are compared with the blocks of all other texts only."""
    sizes = members.groupBy("head", "component").agg(F.sum("room").alias("room"))
    largest = sizes.groupBy("head").agg(F.max(F.struct("room", "component")).alias("most"), F.sum("room").alias("room"))
    cut = largest.where("room > most.room").select(
        "head", F.col("most.component").alias("largest"), _blocks(F.col("most.room")).alias("joined"), _blocks(F.col("room") - F.col("most.room")).alias("apart")
    )
    inside, place = F.col("component") == F.col("largest"), F.xxhash64("doc_id")
    block = F.when(inside, F.col("apart") + F.pmod(place, F.col("joined"))).otherwise(F.pmod(place, F.col("apart"))).cast("int")
    reach = F.when(inside, F.col("apart")).otherwise(F.col("apart") + F.col("joined"))
    places = (
        members.join(cut, "head").select("doc_id", F.struct("head", F.col("component").alias("part"), block.alias("block"), reach.alias("reach")).alias("g"))
        .groupBy("doc_id").agg(F.collect_list("g").alias("places"))
    )
    cells = (
        sets.where(F.exists("groups", lambda g: g["blocks"] > 1)).select("doc_id", "shingles").join(places, "doc_id")
        .select("shingles", F.explode("places").alias("g")).select("shingles", "g.*")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .select("shingles", "head", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return _linked(cells, percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored. Texts whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` in 100 are linked; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks its row. A null or
    blank text has no shingles and links with nothing. Rows that repeat an id
    with the same text get equal results; a null id gets a null component."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = materialize(
        texts.mapInArrow(_sketches(width), "doc_id long, n_shingles long, set_id binary, keys array<long>"), "shingles"
    )
    some = found.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    room = (F.col("n_shingles") + BLOCK_SHINGLES // BLOCK_ROWS).alias("room")
    firsts = some.join(classes, "set_id").where("doc_id = first").select("doc_id", room, F.explode("keys").alias("key")).distinct()

    lists = firsts.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = materialize(firsts.join(lists, "key").select("head", "doc_id", "room").distinct(), "groups")
    groups = members.groupBy("head").agg(_blocks(F.sum("room")).alias("blocks"))
    wanted = members.join(groups, "head").groupBy("doc_id").agg(F.collect_list(F.struct("head", "blocks")).alias("groups"))
    sets = materialize(
        texts.hint("merge").join(wanted, "doc_id")
        .mapInArrow(_full_sets(width), "doc_id long, groups array<struct<head:long,blocks:int>>, shingles binary"), "sets"
    )

    nodes = classes.select(F.col("first").alias("node"))
    joined = materialize(connected_components(spark, nodes, links_within_blocks(sets, percent)), "joined")
    crowded = members.join(groups.where("blocks > 1").select("head"), "head").join(joined.withColumnRenamed("node", "doc_id"), "doc_id")
    known = joined.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    parts = connected_components(spark, nodes, known.unionByName(links_across_blocks(sets, crowded, percent)))
    reached = classes.join(parts, classes["first"] == parts["node"]).select("set_id", "component")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return found.join(reached, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` over four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=4)
