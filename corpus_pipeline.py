"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of ``documents``; the last returns where each piece
of each document stands in the training sequences. Stage results are stored as
Parquet in the shared folder, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.languages import fold, known_language, learn_languages
from alertlake.llm.near_duplicates import near_duplicates
from alertlake.llm.packing import packed_documents
from alertlake.llm.passages import without_repeats
from alertlake.llm.toxicity import THRESHOLD, trained_score
from alertlake.session import materialize
from alertlake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier passes: those without text always, and
    all of them where ``labels`` don't show it both toxic and clean texts."""
    table = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return docs.where(trained_score(table, labels)("text") < THRESHOLD)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is explained by the mixture of labelled languages found for
    it. Those without text or letters go."""
    table = spark.read.parquet(table_path(sf_dir, "documents"))
    return docs.where(known_language(learn_languages(table.where(fold(5) != 0)))("text"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row for each id and text, the one whose other columns sort first."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.groupBy("doc_id", "text").agg(F.min(F.struct(*(rest or [F.lit(0)]))).alias("rest"))
    return rows.select(*(F.col("rest").getField(c).alias(c) if c in rest else F.col(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id.

    Rows that repeat an id and its text become one. Documents without an id are
    in no group: they stay, those with equal texts as one."""
    firsts = near_duplicates(docs).where("kept").select("doc_id")
    kept = docs.hint("merge").join(firsts, "doc_id", "left_semi").select(docs.columns)
    return one_of_each(kept).unionByName(one_of_each(docs.where("doc_id is null")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of at most 1024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
