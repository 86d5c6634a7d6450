"""The languages of a text, as a mixture.

A language is known by how often it uses each byte trigram, learned from
labelled texts. Each word of a text has a likelihood under every language.
Expectation-maximisation finds the proportions of languages that explain the
words best; sets of the languages with the largest proportions are then
compared by likelihood, less a penalty for each further language, so that a
name or a quotation does not count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.text import text_slices, words
from alertlake.sources.tables import table_path

BUCKETS = 1 << 15
#: About so many texts of each language are learned from, picked by a hash of their id.
TEXTS_PER_LANGUAGE = 3000
ROUNDS = 12
#: Log-likelihood that a further language must gain for each halving of its chance share.
PENALTY = 2.0
UNKNOWN = "und"


def lowered(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text").fill_null("")))


def trigrams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each byte of each word, by it and its two neighbours, and
    where each word's buckets begin. Neighbours outside a word are a space."""
    length = end - start
    first = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(start - first, length)
    code = data[at].astype(np.uint32)
    before, after = np.full(len(at), 32, np.uint32), np.full(len(at), 32, np.uint32)
    before[1:], after[:-1] = code[:-1], code[1:]
    before[first] = 32
    after[first + length - 1] = 32
    mixed = (before << 16 | code << 8 | after) * np.uint32(2654435761)
    return (mixed >> np.uint32(17)).astype(np.int64), first


@dataclass
class LanguageModel:
    """Names of the languages and the log-probability of each trigram bucket in each."""

    names: list[str]
    log_share: np.ndarray

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word under each language, and where each row's words begin."""
        start, end, row = words(data, offsets)
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        if not len(start):
            return np.zeros((0, len(self.names)), np.float32), bounds
        bucket, first = trigrams(data, start, end)
        return np.add.reduceat(self.log_share[bucket], first, axis=0), bounds

    def fits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether at least half of each row's words without digits are likelier in
        some language of the row's mixture than if all trigram buckets had equal chances."""
        start, end, row = words(data, offsets)
        scores, bounds = self.word_scores(data, offsets)
        chosen = np.where(mixtures(scores, bounds)[row] > 0, scores, -np.inf)
        likelier = chosen.max(axis=1) > (start - end) * np.log(BUCKETS)
        digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
        plain = digits[end] == digits[start]
        rows = len(offsets) - 1
        return 2 * np.bincount(row[plain & likelier], minlength=rows) >= np.bincount(row[plain], minlength=rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, data, offsets in text_slices(lowered(batch), "text"):
            for i, lang in enumerate(rows.column("lang").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                start, end, _ = words(text, np.array([0, len(text)]))
                if len(start):
                    counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    counts[lang] += np.bincount(trigrams(text, start, end)[0], minlength=BUCKETS)
    for lang, n in counts.items():
        bucket = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket)), pa.array(bucket), pa.array(n[bucket])], ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from ``doc_id``, ``text`` and ``lang``; rows without a text or a
    language don't count. The driver gets one number for each language and
    bucket at most."""
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, per_language / sizes[name]))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = picked.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((BUCKETS, len(names)), 0.5)
    place = {name: i for i, name in enumerate(names)}
    columns = np.array([place[x] for x in counted.column("lang").to_pylist()], np.int64)
    table[counted.column("bucket").to_numpy(), columns] += counted.column("n").to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def _fit(likelihood: np.ndarray, shares: np.ndarray, row: np.ndarray, begin: np.ndarray, size: np.ndarray, rounds: int) -> np.ndarray:
    for _ in range(rounds):
        part = likelihood * shares[row]
        part /= part.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(part, begin, axis=0) / size[:, None]
    return shares


def mixtures(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Proportions of the chosen languages for each row; all 0 for a row without words."""
    out = np.zeros((len(bounds) - 1, scores.shape[1]))
    size = np.diff(bounds)
    some = np.flatnonzero(size)
    if not len(some) or not scores.shape[1]:
        return out
    begin, size = bounds[some], size[some]
    row = np.repeat(np.arange(len(some)), size)
    top = scores.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(scores - top, -60))
    languages = scores.shape[1]
    full = _fit(likelihood, np.full((len(some), languages), 1 / languages, np.float32), row, begin, size, ROUNDS)
    full = np.maximum(full, 1e-9)
    rank = np.argsort(np.argsort(-full, axis=1), axis=1)
    best, chosen = np.full(len(some), -np.inf), full
    for n in range(1, languages + 1):
        shares = np.where(rank < n, full, 0)
        shares = (shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)
        explained = np.add.reduceat(np.log((likelihood * shares[row]).sum(axis=1) + 1e-30), begin)
        value = explained - PENALTY * n * np.log(size + 1)
        better = value > best
        best = np.where(better, value, best)
        chosen = np.where(better[:, None], shares, chosen)
    out[some] = chosen
    return out


def language_mixture(model: LanguageModel):
    """A column function from texts to an array of ``struct(lang, share)``: the
    languages of the whole text with their share of its words, largest first.

    The array is empty for a text that is null or has no letter, and for any
    text if the model knows no language."""

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(lowered(pa.record_batch([texts], ["text"])), "text"):
            shares = mixtures(*model.word_scores(data, offsets))
            order = np.argsort(-shares, axis=1, kind="stable")
            out += [[{"lang": model.names[j], "share": min(1.0, float(share[j]))} for j in first if share[j] > 0] for share, first in zip(shares, order)]
        return pa.array(out, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return lambda text: F.when(F.col(text).rlike(r"\p{L}"), mixture(text)).otherwise(F.array().cast("array<struct<lang:string,share:double>>"))


def known_language(model: LanguageModel):
    """A column function from texts to whether the languages of their mixture
    explain them. False for a text that is null or has no letter, and for any text
    if the model knows no language. Words with digits don't count, so a text whose
    words all have some is taken as known."""
    if not model.names:
        return lambda text: F.lit(False)

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        slices = text_slices(lowered(pa.record_batch([texts], ["text"])), "text")
        return pa.array(np.concatenate([np.zeros(0, bool), *(model.fits(data, offsets) for _, data, offsets in slices)]))

    return lambda text: F.coalesce(F.col(text).rlike(r"\p{L}") & known(text), F.lit(False))


def fold(folds: int) -> Column:
    """A stable fold number of a row from its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the table ``documents``, learned from four fifths of its rows."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    languages = language_mixture(learn_languages(docs.where(fold(5) != 0)))
    first = F.get("languages", F.lit(0))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), languages("text").alias("languages")).select(
        "doc_id",
        "held_out",
        F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
