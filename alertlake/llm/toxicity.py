"""Toxicity of texts by a convolutional classifier trained in numpy.

A word's embedding is the sum of hashed rows for the whole word and for its
first bytes, which covers inflected forms. Filters of several widths slide
over the words, the strongest answer of each filter stands for the text, and
a logistic layer weighs them. Scores are then shifted for each language, as
told from the text, so that one threshold fits all.

A bounded number of texts gives a start. From there executors learn from every
labelled text, each from its own share, and their models are averaged.

Filters are linear in the embeddings, so each filter's answer to each hashed
row is tabled once and a text only adds table rows.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.languages import LanguageModel, fold, learn_languages, lowered
from alertlake.llm.text import mix, text_slices, word_hashes, words
from alertlake.session import materialize
from alertlake.sources.tables import table_path

ROWS = 1 << 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Bytes of the word beginnings that are hashed beside the whole word.
PREFIXES = (4, 5, 6)
#: Training starts with about so many labelled texts of each class, picked by a hash of their id.
TEXTS_PER_CLASS = 2500
#: Longer texts are left out of the start, which bounds what the driver holds.
WORDS_PER_TEXT = 5000
STEPS = 600
RATE = 0.08
#: After the start, so many passes over all labelled texts.
PASSES = 2
#: A step takes so many texts, fewer if they have more words than this.
BATCH, WORDS_AT_ONCE = 64, 200_000
#: Parameters are averaged in so many blocks.
BLOCKS = 64
#: Logits are counted by steps of this size to find the best cut.
LOGIT_STEP = 0.01
THRESHOLD = 0.7
SEED = 8


def word_rows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashed rows of each word: of its beginnings and of the whole. Marks around a word don't count."""
    letter = (data >= 97) & (data <= 122) | (data >= 128) | (data >= 48) & (data <= 57)
    marks = np.concatenate(([0], np.cumsum(~letter)))
    start = start + (~letter[start] if len(start) else 0)
    end = end - ((~letter[end - 1]) & (end - start > 1) if len(end) else 0)
    end = np.maximum(end, start)
    plain = marks[end] == marks[start]
    whole = np.zeros(len(start), np.uint64)
    some = end > start
    whole[some] = word_hashes(data, start[some], end[some])
    out = [whole]
    for n in PREFIXES:
        stop = np.minimum(end, start + n)
        part = np.zeros(len(start), np.uint64)
        part[some] = word_hashes(data, start[some], stop[some])
        out.append(mix(np.where(plain, part, whole) + np.uint64(n)))
    return (np.stack(out, axis=1) % np.uint64(ROWS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weights, and the shift of a score's logit for each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    shifts: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls) -> ToxicityModel:
        random = np.random.default_rng(SEED)
        return cls(
            random.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32),
            [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.zeros(FILTERS * len(WIDTHS), np.float32),
            np.abs(random.normal(0, 0.3, FILTERS * len(WIDTHS))).astype(np.float32),
            -1.0,
        )

    def parameters(self) -> np.ndarray:
        parts = [self.embedding, *self.filters, self.bias, self.weights, np.array([self.intercept])]
        return np.concatenate([x.ravel() for x in parts]).astype(np.float32)

    def set_parameters(self, values: np.ndarray) -> None:
        at = 0
        for x in (self.embedding, *self.filters, self.bias, self.weights):
            x[...] = values[at : at + x.size].reshape(x.shape)
            at += x.size
        self.intercept = float(values[at])

    def tables(self) -> list[np.ndarray]:
        """Each place of each filter applied to every row of the embedding."""
        return [self.embedding @ place for width in self.filters for place in width]

    def answers(self, rows: np.ndarray, begin: np.ndarray, tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Filter answers at each word, and the largest for each text. ``begin``:
        where texts begin; each ends with as many padding words as the widest
        filter reaches over, so that no answer mixes two texts."""
        out, at = [], 0
        for width in WIDTHS:
            total = np.zeros((len(rows), FILTERS), np.float32)
            for place in range(width):
                table = tables[at + place]
                seen = rows[place:]
                total[: len(seen)] += sum(table[seen[:, i]] for i in range(rows.shape[1]))
            at += width
            out.append(total)
        top = np.concatenate([np.maximum.reduceat(x, begin, axis=0) for x in out], axis=1)
        return out, top

    def logits(self, top: np.ndarray) -> np.ndarray:
        return np.tanh(np.maximum(top + self.bias, 0)) @ self.weights + self.intercept


PADDING = max(WIDTHS)


def padded(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word rows with padding words after each text, and where texts begin."""
    size = np.diff(bounds)
    begin = bounds[:-1] + np.arange(len(size)) * PADDING
    out = np.zeros((len(rows) + len(size) * PADDING, 1 + len(PREFIXES)), np.int32)
    out[np.arange(len(rows)) + np.repeat(np.arange(len(size)), size) * PADDING] = rows
    return out, begin


class Training:
    """A model in training by Adagrad on the logistic loss, both classes weighing the
    same. ``share`` is the part of toxic texts among all that it learns from."""

    def __init__(self, share: float) -> None:
        self.model, self.share = ToxicityModel.untrained(), share
        self.seen = {name: np.full_like(getattr(self.model, name), 1e-4) for name in ("embedding", "bias", "weights")}
        self.seen_filters, self.seen_intercept = [np.full_like(x, 1e-4) for x in self.model.filters], 1e-4

    def step(self, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
        """Learn from the word rows of some texts and their labels."""
        model, weight = self.model, np.where(toxic == 1, 0.5 / self.share, 0.5 / (1 - self.share))
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        rows, begin = padded(np.concatenate(texts), bounds)
        answers, top = model.answers(rows, begin, model.tables())
        active = np.tanh(np.maximum(top + model.bias, 0))
        error = ((1 / (1 + np.exp(-(active @ model.weights + model.intercept))) - toxic) * weight / len(texts)).astype(np.float32)
        back = error[:, None] * model.weights * (1 - active**2) * (top + model.bias > 0)
        slope_weights, slope_bias = error @ active + 1e-5 * model.weights, back.sum(axis=0)
        text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(begin, len(rows))))
        slope_embedding = np.zeros_like(model.embedding)
        slope_filters = [np.zeros_like(x) for x in model.filters]
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            place, which = np.nonzero(answers[k] == top[text_of, own])
            text = text_of[place]
            first = np.unique(text * FILTERS + which, return_index=True)[1]
            place, which, text = place[first], which[first], text[first]
            strength = back[text, own.start + which]
            for j in range(width):
                inside = place + j < len(rows)
                p, f, s = place[inside] + j, which[inside], strength[inside]
                vectors = model.embedding[rows[p]].sum(axis=1)
                np.add.at(slope_filters[k][j].T, f, s[:, None] * vectors)
                change = s[:, None] * model.filters[k][j].T[f]
                for i in range(rows.shape[1]):
                    np.add.at(slope_embedding, rows[p, i], change)
        for name, slope in (("embedding", slope_embedding), ("bias", slope_bias), ("weights", slope_weights)):
            self.seen[name] += slope**2
            getattr(model, name)[...] -= rate * slope / np.sqrt(self.seen[name])
        for x, total, slope in zip(model.filters, self.seen_filters, slope_filters):
            total += slope**2
            x -= rate * slope / np.sqrt(total)
        self.seen_intercept += error.sum() ** 2
        model.intercept -= rate * error.sum() / np.sqrt(self.seen_intercept)


def start(texts: list[np.ndarray], toxic: np.ndarray, share: float) -> Training:
    """Training begun with a few texts, if they cover both classes."""
    training, random = Training(toxic.mean() if len(np.unique(toxic)) == 2 else share), np.random.default_rng(SEED)
    order = np.zeros(0, int)
    for step in range(STEPS if len(np.unique(toxic)) == 2 else 0):
        if not len(order):
            order = random.permutation(len(texts))
        pick, order = order[:BATCH], order[BATCH:]
        training.step([texts[i] for i in pick], toxic[pick], RATE / (1 + 3 * step / STEPS))
    training.share = share
    return training


def best_cut(value: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit that splits the classes with the fewest errors, midway between its
    neighbours, from the number of toxic and of clean texts at each ascending ``value``."""
    errors = np.concatenate(([0], np.cumsum(toxic))) + clean.sum() - np.concatenate(([0], np.cumsum(clean)))
    edges = np.concatenate(([value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]))
    least = np.flatnonzero(errors == errors.min())
    return float(edges[least[len(least) // 2]])


def _texts(languages: LanguageModel):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(lowered(batch), "text"):
                found, bounds, told = features(data, offsets, languages)
                found = found.astype(np.int16)
                texts = pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                columns = [rows.column("part"), rows.column("pick"), rows.column("toxic"), pa.array(told, pa.int32()), texts]
                yield pa.RecordBatch.from_arrays(columns, ["part", "pick", "toxic", "language", "words"])

    return read


def features(data: np.ndarray, offsets: np.ndarray, languages: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word rows of a run of texts, their bounds, and the number of each text's likeliest language."""
    start, end, _ = words(data, offsets)
    scores, bounds = languages.word_scores(data, offsets)
    sums = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)))
    totals = sums[bounds[1:]] - sums[bounds[:-1]]
    return word_rows(data, start, end), bounds, totals.argmax(axis=1) if scores.shape[1] else np.zeros(len(bounds) - 1, int)


def _word_rows(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int16).reshape(-1, 1 + len(PREFIXES)) for x in texts.to_pylist()]


def _few_at_once(texts: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
    """``order`` in runs of at most ``BATCH`` texts and about ``WORDS_AT_ONCE`` words."""
    words = np.cumsum([len(texts[i]) for i in order]) // WORDS_AT_ONCE
    return np.split(order, np.flatnonzero(np.diff(np.arange(len(order)) // BATCH) | np.diff(words)) + 1)


def _shares(training: Training):
    """Learn on from one task's texts; gives the parameters in blocks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random, n, first = copy.deepcopy(training), np.random.default_rng(SEED), 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, toxic = _word_rows(batch.column("words")), batch.column("toxic").to_numpy()
            for pick in _few_at_once(texts, random.permutation(len(texts))):
                own.step([texts[i] for i in pick], toxic[pick], RATE / 4)
            first = first if n else batch.column("part")[0].as_py()
            n += len(texts)
        if n:
            blocks = [x.tobytes() for x in np.array_split(own.model.parameters(), BLOCKS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "first": [first] * BLOCKS, "n": [n] * BLOCKS, "values": blocks})

    return read


def _average(shares: pa.Table) -> pa.Table:
    """One block's mean over all tasks, in an order that doesn't vary from run to run."""
    shares = shares.sort_by([("first", "ascending"), ("n", "ascending")])
    values = np.stack([np.frombuffer(x, np.float32) for x in shares.column("values").to_pylist()])
    mean = np.average(values, axis=0, weights=shares.column("n").to_numpy()).astype(np.float32)
    return pa.table({"block": shares.column("block").slice(0, 1), "values": pa.array([mean.tobytes()], pa.binary())})


def _logits(model: ToxicityModel):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for batch in batches:
            texts = _word_rows(batch.column("words"))
            found = [model.logits(model.answers(*padded(t, np.array([0, len(t)])), tables)[1])[0] for t in texts]
            place = pa.array(np.round(np.array(found, float) / LOGIT_STEP).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("language"), batch.column("toxic"), place], ["language", "toxic", "place"])

    return read


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their ``toxic`` and two numbers below a million, ``part`` and ``pick``, from a hash of their id.

    Spark would broadcast labels whose files are small, through the driver. Ids and
    labels compress so well that this says little about their number, so both sides
    are always shuffled."""
    rows = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    part, pick = (F.pmod(F.xxhash64("doc_id", *seed), F.lit(1_000_000)) for seed in ([F.lit(SEED)], []))
    return docs.where("text is not null").select("doc_id", "text", part.alias("part"), pick.alias("pick")).join(rows.hint("merge"), "doc_id")


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """A model from all texts of ``docs`` with ``toxic`` (0 or 1) in ``labels``, joined
    on ``doc_id``; rows without a text or label don't count. About ``per_class`` texts
    of each class give the driver a start, then executors learn from all. A fifth of
    the texts, told by their ids, sets the shifts instead. None if the texts don't
    cover both classes."""
    stored = materialize(labelled_texts(docs, labels).mapInArrow(_texts(languages), "part long, pick long, toxic int, language int, words binary"), "labelled-words")
    learned, checked = stored.where("part % 5 != 0"), stored.where("part % 5 = 0")
    sizes = {r["toxic"]: r["n"] for r in learned.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    chance = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    short = F.octet_length("words") <= WORDS_PER_TEXT * 2 * (1 + len(PREFIXES))
    sample = learned.where((F.col("pick") < chance * 1_000_000) & short).select("part", "toxic", "words").toArrow()
    sample = sample.sort_by([("part", "ascending"), ("toxic", "ascending"), ("words", "ascending")])
    training = start(_word_rows(sample.column("words")), sample.column("toxic").to_numpy(), sizes[1] / (sizes[0] + sizes[1]))
    for _ in range(PASSES):
        shares = learned.select("part", "toxic", "words").mapInArrow(_shares(training), "block int, first long, n long, values binary")
        blocks = shares.groupBy("block").applyInArrow(_average, "block int, values binary").toArrow().sort_by("block")
        training.model.set_parameters(np.frombuffer(b"".join(blocks.column("values").to_pylist()), np.float32))
    model = training.model
    places = checked.select("language", "toxic", "words").mapInArrow(_logits(model), "language int, toxic int, place int")
    counts = places.groupBy("language", "place").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toPandas()
    for number, own in counts.sort_values("place").groupby("language"):
        if own.toxic.any() and own.clean.any():
            model.shifts[languages.names[number]] = -best_cut(own.place.to_numpy() * LOGIT_STEP, own.toxic.to_numpy(), own.clean.to_numpy())
    return model


def toxicity_score(model: ToxicityModel | None, languages: LanguageModel):
    """A column function from texts to scores between 0 and 1. A text that is
    null or has no word scores 0, and so does every text without a model."""
    if model is None:
        return lambda text: F.lit(0.0)
    tables = model.tables()
    shifts = np.array([model.shifts.get(name, 0.0) for name in languages.names] or [0.0])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(lowered(pa.record_batch([texts], ["text"])), "text"):
            found, bounds, told = features(data, offsets, languages)
            logits = model.logits(model.answers(*padded(found, bounds), tables)[1]) + shifts[told] + np.log(THRESHOLD / (1 - THRESHOLD))
            out.append(np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-logits)), 0.0))
        return pa.array(np.concatenate(out))

    return score


def trained_score(docs: DataFrame, labels: DataFrame):
    """``toxicity_score`` by a model learned from two thirds of ``labels`` and their
    texts in ``docs``. Labels that lack toxic or clean texts teach nothing: all score 0."""
    learned = docs.where(fold(3) != 1)
    languages = learn_languages(learned)
    return toxicity_score(learn_toxicity(learned, labels.where(fold(3) != 1), languages), languages)


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the table ``documents``, learned from two thirds of
    ``labels``; ``predicted`` is 1 from a score of 0.7 on."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    score = trained_score(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
