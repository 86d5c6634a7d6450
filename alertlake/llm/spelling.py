"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word's edits are generated, and a Bloom filter of the
vocabulary tells at once that nearly all of them are no words. Only the few
that pass are joined with the vocabulary, which drops the filter's errors. An
insertion is the other word's deletion, so deletions and replacements are
enough.

The filter has a part for each word length, made of 64-bit blocks of which an
edit reads one. Its size is bounded: a vocabulary too large for it makes more
edits pass, and the join still returns the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.text import ODD, mix, powers, text_slices
from alertlake.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's form must be so many times as frequent as the word.
RATIO = 5
BITS_PER_WORD = 24
#: Largest size of the filter, 32 MB.
MAX_BLOCKS = 1 << 22
#: So many bytes of words, and so many edits, are looked at together.
WORD_BYTES = 1 << 16
EDITS_AT_ONCE = 1 << 21
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
LETTERS = r"[A-Za-zÀ-ÿ]+"


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters of ``text``, A-Z lower-cased.
    A null text has none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


class Letters:
    """The letters of several words, with sums from which the hash of any edit follows."""

    def __init__(self, words: list[str]) -> None:
        self.size = np.array([len(w) for w in words], np.int64)
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.begin = np.cumsum(self.size) - self.size
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.place = np.arange(len(self.code)) - self.begin[self.word]
        self.factor = powers(int(self.size.max(initial=0)) + 1)[self.place]
        terms = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.code * ODD) * self.factor)))
        self.before = terms[:-1] - terms[self.begin[self.word]]
        self.total = terms[self.begin + self.size] - terms[self.begin]


class WordFilter:
    """A blocked Bloom filter with one part for each word length."""

    def __init__(self, counts: dict[int, int]) -> None:
        wanted = {size: 1 + n * BITS_PER_WORD // 64 for size, n in counts.items()}
        shrink = min(1.0, MAX_BLOCKS / max(sum(wanted.values()), 1))
        self.blocks = np.zeros(max(wanted, default=0) + 1, np.uint64)
        for size, n in wanted.items():
            self.blocks[size] = max(1, int(n * shrink))
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(0, np.uint64)

    def spot(self, sums: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, by the sum of its letters, and its bits there."""
        h = mix(sums)
        block = self.first[size] + ((h >> np.uint64(32)) * self.blocks[size] >> np.uint64(32))
        one, low = np.uint64(1), np.uint64(63)
        return block, one << (h & low) | one << (h >> np.uint64(6) & low) | one << (h >> np.uint64(12) & low) | one << (h >> np.uint64(18) & low)

    def holds(self, sums: np.ndarray, size: np.ndarray) -> np.ndarray:
        block, bits = self.spot(sums, size)
        return (self.bits[block] & bits == bits) & (self.blocks[size] > 0)


def word_filter(vocabulary: DataFrame) -> WordFilter:
    """The filter of all words. The driver gets its blocks, ``MAX_BLOCKS`` at most."""
    counts = {r["size"]: r["n"] for r in vocabulary.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    out = WordFilter(counts)

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = Letters(batch.column("word").to_pylist())
            block, bits = out.spot(letters.total, letters.size)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = vocabulary.select("word").mapInArrow(spots, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out.bits = np.zeros(int(out.blocks.sum()) + 1, np.uint64)
    out.bits[filled.column("block").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return out


def likely_edits(words: list[str], alphabet: np.ndarray, known: WordFilter) -> Iterator[tuple[int, str]]:
    """Deletions and replacements in each word that the filter lets pass, each once."""
    letters = Letters(words)
    size = letters.size[letters.word]
    # of equal neighbours only the last is deleted, since either gives the same word
    last = np.append(letters.code[1:] != letters.code[:-1], True) if len(size) else np.zeros(0, bool)
    last |= letters.place == size - 1
    own = mix(letters.code * ODD) * letters.factor
    rest = letters.total[letters.word] - letters.before - own
    for at in np.flatnonzero(last & known.holds(letters.before + rest * INVERSE, size - 1)):
        word, place = words[letters.word[at]], letters.place[at]
        yield letters.word[at], word[:place] + word[place + 1 :]
    base, step = letters.total[letters.word] - own, max(1, EDITS_AT_ONCE // max(len(alphabet), 1))
    values = mix(alphabet * ODD)
    for first in range(0, len(base), step):
        part = slice(first, first + step)
        sums = base[part, None] + letters.factor[part, None] * values
        found = known.holds(sums, size[part, None]) & (letters.code[part, None] != alphabet)
        for at, letter in zip(*np.nonzero(found)):
            word, place = words[letters.word[first + at]], letters.place[first + at]
            yield letters.word[first + at], word[:place] + chr(alphabet[letter]) + word[place + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two near words of ``(word, n)``, in both orders."""
    known = word_filter(vocabulary)
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in used), np.uint64)
    shared = vocabulary.sparkSession.sparkContext.broadcast(known)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch, "word", WORD_BYTES):
                found = list(likely_edits(rows.column("word").to_pylist(), alphabet, shared.value))
                row = pa.array([i for i, _ in found], pa.int64())
                columns = [rows.column("word").take(row), rows.column("n").take(row), pa.array([edit for _, edit in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

    likely = vocabulary.select("word", "n").mapInArrow(edits, "word string, n long, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.when(F.length("near") < F.length("word"), F.array(there, back)).otherwise(F.array(there))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: the end of the chain of forms. A
    form is more frequent than its word, so chains are short and end; each round
    doubles how far a word looks."""
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialize(
            ahead.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
            "word-roots",
        )
        ahead = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Frequent words with the common form that each is a variant of.

    ``words`` has one row for each occurrence of a ``word``; nulls and other
    columns don't count. A word of the result has ``min_length`` letters and
    ``min_count`` occurrences (``n``) at least. ``n_near`` counts its near words.
    ``form`` is the most frequent of them, of equal ones the first in the
    order of code points, if it has ``ratio`` times as many occurrences
    (``form_n``), else null. ``root`` is the last form that the word leads to, or
    the word itself."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "word-forms")
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
