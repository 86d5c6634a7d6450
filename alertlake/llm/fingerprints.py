"""Fingerprints of texts as Merkle trees, in Spark SQL functions only.

A text's lines are its paragraphs, and a fixed number of neighbouring
paragraphs make a section. Phrases of a few words are the leaves: a paragraph
hashes its phrases, a section its paragraphs and the root all sections. Equal
roots mean equal texts. Where roots differ, the sections and paragraphs that
differ show where the edit is, and the share of common phrases tells how much
of the text it left alone.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.sources.tables import table_path

#: Up to two words with the white space after them, ending at a line feed at the latest; no character is left out.
PHRASE = r"(?:\S++[^\S\n]*+){1,2}+\n?+|\s++"
SECTION_PARAGRAPHS = 8
#: Stands for a missing id when rows are put in order.
LOWEST_ID = -(1 << 63)


def with_tree(docs: DataFrame, text: str, tree: str) -> DataFrame:
    """``docs`` with the tree of ``text`` as ``tree``: a struct of ``phrases``,
    ``paragraphs``, ``sections`` (arrays of hashes in text order) and ``root``.
    A null text has the tree of an empty one."""
    leaves, paragraphs, sections = f"{tree}_1", f"{tree}_2", f"{tree}_3"
    size = SECTION_PARAGRAPHS
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(size))
    lines = F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")
    return (
        docs.withColumn(leaves, F.transform(lines, lambda x: F.transform(F.regexp_extract_all(x, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))))
        .withColumn(paragraphs, F.transform(leaves, lambda x: F.xxhash64(x)))
        .withColumn(sections, F.transform(starts, lambda i: F.xxhash64(F.slice(paragraphs, i, size))))
        .withColumn(
            tree,
            F.struct(
                F.flatten(leaves).alias("phrases"),
                F.col(paragraphs).alias("paragraphs"),
                F.col(sections).alias("sections"),
                F.sha2(F.array_join(F.col(sections).cast("array<string>"), ",").cast("binary"), 256).alias("root"),
            ),
        )
        .drop(leaves, paragraphs, sections)
    )


def fingerprint(tree: Column) -> Column:
    """The tree as a string: its root, then the low 32 bits of each phrase."""
    codes = F.transform(tree["phrases"], lambda p: F.hex(p.bitwiseAND(F.lit(0xFFFFFFFF))))
    return F.concat(tree["root"], F.lit(":"), F.array_join(codes, "."))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct phrases of two trees that both have, from 0 to 1; two empty trees are alike."""
    common = F.size(F.array_intersect(a["phrases"], b["phrases"]))
    total = F.size(F.array_distinct(a["phrases"])) + F.size(F.array_distinct(b["phrases"]))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(F.coalesce(2.0 * common / total, F.lit(0.0)))


def first_difference(a: Column, b: Column, level: str) -> Column:
    """Place, from 0, of the first branch that differs on a level (``sections``
    or ``paragraphs``) of two trees; null if none does."""
    same = F.zip_with(a[level], b[level], lambda x, y: x.eqNullSafe(y))
    return F.nullif(F.array_position(same, False), F.lit(0)) - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the row with the next
    higher ``doc_id``, and of the first row for the last.

    Rows are ordered within ranges of ids that hold about equally many, as many
    ranges as the session shuffles partitions times four. The first row of each
    range is also placed behind the range before it, so texts move once."""
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("place"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(float(LOWEST_ID))).alias("at"),
    )
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    every = Window.orderBy("range")
    firsts = rows.groupBy("range").agg(F.min("place").alias("place")).select(
        "place", F.coalesce(F.lag("range").over(every), F.max("range").over(Window.partitionBy())).alias("range")
    )
    # one row for each range
    behind = rows.drop("range").join(F.broadcast(firsts), "place").withColumn("behind", F.lit(True))
    order = Window.partitionBy("range").orderBy("behind", "place", "text")
    return (
        rows.withColumn("behind", F.lit(False)).unionByName(behind)
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("behind")).select("doc_id", "text", "next_text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it, to see that a small
    change keeps a fingerprint near and another text is far.

    The edit puts as much as there is of the next text's beginning in place of
    the second half. ``edited_section`` and ``edited_paragraph`` tell where the
    trees say that the edit begins. Null texts are empty; rows that repeat an id
    follow each other by text, rows without an id come first."""
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))"), F.expr("substring(next_text, 1, cast(n_chars div 2 as int))"))
    rows = with_tree(with_tree(with_tree(rows.withColumn("edited", edited), "text", "tree"), "edited", "edited_tree"), "next_text", "next_tree")
    tree, changed, following = F.col("tree"), F.col("edited_tree"), F.col("next_tree")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(tree).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"),
        likeness(tree, changed).alias("near_edited"),
        likeness(tree, following).alias("near_next"),
        first_difference(tree, changed, "sections").alias("edited_section"),
        first_difference(tree, changed, "paragraphs").alias("edited_paragraph"),
    )


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the table ``documents`` and of an edit of each text."""
    return edited_fingerprints(spark.read.parquet(table_path(data_dir, "documents")))
