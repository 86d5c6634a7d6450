"""Near-duplicate embeddings by cosine similarity.

Random hyperplanes give each vector a sign for each plane. A table of planes
puts vectors with equal signs into one bucket; several independent tables make
it likely that a close pair shares a bucket at least once. Bits for each table
grow with the logarithm of the number of vectors, which keeps buckets small,
and the number of tables follows from the wanted recall at the threshold.

Most vectors of a bucket have no close partner in it. A short sketch, more
signs of the same kind, travels to the buckets first, and only vectors whose
sketch lies near another one's follow. These are compared exactly, in double precision, as one matrix
product. A bucket returns a count of links for each vector and the links of a
spanning forest, never its pairs; a pair counts only in the first table that
brings it together. Buckets above a fixed number of rows are cut into blocks,
and each pair of blocks is a task of its own. Equal vectors are compared once
and count as many times as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.components import connected_components
from alertlake.session import materialize
from alertlake.sources.tables import table_path

#: Share of the pairs at exactly the threshold that the tables must find; closer pairs are found more often.
RECALL = 0.9999
BUCKET_ROWS = 256
#: Signs of a sketch. Those of a pair at the threshold differ more often than the limit allows about once in a billion times.
SKETCH_BITS = 192
DEVIATIONS = 6
BLOCK_ROWS = 1000
SEED = 20


def table_shape(n: int, cosine: float) -> tuple[int, int]:
    """Planes for each table and number of tables for ``n`` vectors."""
    bits = min(30, max(1, round(math.log2(max(n, 1) / BUCKET_ROWS)) if n > BUCKET_ROWS else 1))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all parts finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _signer(bits: int, tables: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                planes = np.random.default_rng(SEED).standard_normal((size, bits * tables + SKETCH_BITS))
                signs = _unit(rows.column("vector"), size) @ planes > 0
                codes = (signs[:, :-SKETCH_BITS].reshape(-1, tables, bits) @ (1 << np.arange(bits))).astype(np.int32)
                sketches = np.packbits(signs[:, -SKETCH_BITS:], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id").combine_chunks(), rows.column("size").combine_chunks(),
                     pa.array(list(codes), pa.list_(pa.int32())), pa.array([s.tobytes() for s in sketches], pa.binary())],
                    ["vec_id", "size", "codes", "sketch"],
                )

    return sign


def _with_partner(cosine: float):
    """Rows of a bucket whose sketch is near another one's; all rows of a bucket of several blocks."""
    share = math.acos(cosine) / math.pi
    limit = SKETCH_BITS * share + DEVIATIONS * math.sqrt(SKETCH_BITS * share * (1 - share))

    def pick(rows: pa.Table) -> pa.Table:
        out = rows.select(["vec_id", "table", "code", "blocks"])
        if rows.column("blocks")[0].as_py() > 1:
            return out
        words = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        apart = sum(np.bitwise_count(w[:, None] ^ w[None, :]).astype(np.int16) for w in words.T)
        np.fill_diagonal(apart, SKETCH_BITS)
        return out.filter(pa.array(apart.min(axis=1) <= limit))

    return pick


def _compare(cosine: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        size, table, _, low, high = (k.as_py() for k in key)
        ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
        codes = np.array(rows.column("codes").to_pylist(), np.int32)
        block = rows.column("block").to_numpy()
        vectors = _unit(rows.column("vector"), size)
        close = vectors @ vectors.T >= cosine
        np.fill_diagonal(close, False)
        if low != high:
            close &= block[:, None] != block[None, :]
        root = np.arange(len(ids))
        while True:
            lowest = np.minimum(root, np.where(close, root[None, :], len(ids)).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        for earlier in range(table):
            close &= codes[:, earlier][:, None] != codes[:, earlier][None, :]
        links = close @ copies
        some = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"vec_id": pa.array(ids[some]), "root": pa.array(ids[root[some]]), "links": pa.array(links[some], pa.int64())})

    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of
    numbers); other columns are ignored. Vectors of equal length whose cosine
    is at least ``cosine`` are linked: ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable over links
    and ``kept`` marks its row. A vector that is null, empty, zero, or holds
    null or non-finite parts links with nothing, and neither does one without
    an id. Rows that repeat an id count as one vector, the first of theirs in
    array order, and get equal results."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    usable = rows.where(comparable(F.col("vector")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    classes = materialize(
        usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")), "vectors"
    )
    bits, tables = table_shape(classes.count(), cosine)
    signed = materialize(
        classes.select("vec_id", "vector", "size").mapInArrow(_signer(bits, tables), "vec_id long, size int, codes array<int>, sketch binary"), "signs"
    )
    bucket = ["size", "table", "code"]
    places = signed.select("vec_id", "size", "sketch", F.posexplode("codes").alias("table", "code"))
    buckets = places.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
    met = places.join(buckets, bucket).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    wanted = (
        met.groupBy(*bucket, F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
        .applyInArrow(_with_partner(cosine), "vec_id long, table int, code int, blocks int")
        .groupBy("vec_id").agg(F.collect_list(F.struct("table", "code", "blocks")).alias("places"))
    )
    own = F.pmod(F.xxhash64("vec_id"), F.col("p.blocks")).cast("int")
    cells = (
        classes.join(signed.select("vec_id", "codes"), "vec_id").join(wanted, "vec_id")
        .select("vec_id", "vector", "copies", "size", "codes", F.explode("places").alias("p"))
        .select("vec_id", "vector", "copies", "size", "codes", "p.table", "p.code", own.alias("block"),
                F.explode(F.sequence(F.lit(0), F.col("p.blocks") - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = materialize(
        cells.groupBy("size", "table", "code", "low", "high").applyInArrow(_compare(cosine), "vec_id long, root long, links long"), "links"
    )
    parts = connected_components(
        spark, classes.select(F.col("vec_id").alias("node")), found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = (
        classes.join(links, "vec_id", "left").join(parts, classes["vec_id"] == parts["node"])
        .select("vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    ends = usable.join(reached, "vector").select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(ends, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the table ``embeddings`` at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
