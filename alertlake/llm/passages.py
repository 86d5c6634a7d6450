"""Removal of passages that repeat across documents or within one.

Texts are cut into pieces at sentence and clause marks and at line breaks.
Where a few neighbouring words have no mark, the one with the lowest hash ends
a piece. So words are cut alike wherever they stand, and a passage pasted into
the middle of a sentence still lines up. From every piece on, a span takes as
many pieces as make up a minimum of words. Spans meet by hash over the whole
corpus. The first occurrence of a span, by document id and then by place,
stays; pieces that any later occurrence covers are removed.

Every shared passage of ``4 * WINDOW + SPAN_WORDS - 3`` words, which is 50, holds
a common span: the words next to its ends, whose windows reach outside, may be
cut differently, then a cut comes within one window, and another within one
window after the span's minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.text import ODD, mix, powers, text_slices, word_hashes, words
from alertlake.sources.tables import table_path

SPAN_WORDS = 25
#: Last bytes of words that end a sentence or clause.
MARKS = np.isin(np.arange(256), list(b".!?,;:"))
#: So many neighbouring words of a text hold the end of a piece.
WINDOW = 7
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def piece_ends(hashes: np.ndarray, marked: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words end a piece: marked ones, and those with the lowest hash of any
    ``WINDOW`` neighbours in a text that have no mark; of equal words, all."""
    n = len(hashes)
    if n < WINDOW:
        return marked
    rank = np.where(marked, np.uint64(0), hashes)
    lowest = sliding_window_view(rank, n - WINDOW + 1).min(axis=0)
    lowest[row[WINDOW - 1 :] != row[: n - WINDOW + 1]] = 0
    return rank == sliding_window_view(np.pad(lowest, WINDOW - 1), n).max(axis=0)


class Spans:
    """Spans of pieces of a run of texts: ``hashes``, the row of each, and the
    bytes from ``start`` to ``end`` that it covers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        begin, stop, row = words(data, offsets)
        n = len(begin)
        hashes = word_hashes(data, begin, stop)
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        by_words = np.ones(n + 1, bool)
        first = by_words.copy()
        if n:
            by_words[1:-1] = (row[1:] != row[:-1]) | piece_ends(hashes, MARKS[data[stop - 1]], row)[:-1]
            first[1:-1] = by_words[1:-1] | (breaks[begin[1:]] > breaks[stop[:-1]])
        bounds = np.flatnonzero(first)
        piece = np.arange(len(bounds) - 1)
        last = np.searchsorted(bounds, bounds[:-1] + SPAN_WORDS)
        # a passage may be wrapped into other lines elsewhere, so spans also end where words alone make a cut
        steady = np.append(np.flatnonzero(by_words[bounds]), len(bounds))
        wrapped = steady[np.searchsorted(bounds[steady[:-1]], bounds[:-1] + SPAN_WORDS)]
        # each text's last words have a span of their own, else none might reach them
        close = np.flatnonzero(np.diff(row[bounds[:-1]], append=-1)) + 1 if n else piece
        open_at = np.searchsorted(bounds, bounds[close] - SPAN_WORDS, "right") - 1
        piece, last = np.concatenate((piece, piece, open_at)), np.concatenate((last, wrapped, close))
        fits = (piece >= 0) & (last < len(bounds))
        piece, last = np.divmod(np.unique(piece[fits] * len(bounds) + last[fits]), len(bounds))
        within = row[bounds[piece]] == row[bounds[last] - 1]
        a, b = bounds[piece[within]], bounds[last[within]]
        factor = powers(n + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * factor[:n])))
        back = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, INVERSE))))
        self.hashes = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64)).view(np.int64)
        self.row = row[a]
        follows = np.append(begin, len(data))[b]
        self.start, self.end = begin[a], np.minimum(follows, offsets[self.row + 1])

    def of(self, row: int) -> slice:
        return slice(*np.searchsorted(self.row, (row, row + 1)))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            spans = Spans(data, offsets)
            own = [np.unique(spans.hashes[spans.of(i)]) for i in range(rows.num_rows)]
            row = np.repeat(np.arange(len(own)), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(np.concatenate(own), pa.int64())], ["doc_id", "span"]
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            spans, texts, removed = Spans(data, offsets), [], []
            for i, repeated in enumerate(rows.column("repeated").to_pylist()):
                at = spans.of(i)
                again = np.ones(at.stop - at.start, bool)
                again[np.unique(spans.hashes[at], return_index=True)[1]] = False
                if repeated:
                    again |= np.isin(spans.hashes[at], repeated)
                edges = np.zeros(offsets[i + 1] - offsets[i] + 1, np.int64)
                np.add.at(edges, spans.start[at][again] - offsets[i], 1)
                np.add.at(edges, spans.end[at][again] - offsets[i], -1)
                gone = np.cumsum(edges)[:-1] > 0
                text = data[offsets[i] : offsets[i + 1]]
                texts.append(text[~gone].tobytes().decode())
                chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                cuts = chars[np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))].reshape(-1, 2)
                removed.append([{"start": int(a), "end": int(b)} for a, b in cuts])
            was_null = rows.column("text").is_null()
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(texts, pa.string(), mask=was_null.to_numpy(zero_copy_only=False)), rows.column("rest"),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "text", "rest", "removed"],
            )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the last column
    ``removed`` listing the character spans taken out, by their place in the
    old text.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns come
    along, except an old ``removed``. Every row stays, with an empty text if
    nothing of it is new. A null text stays null, and a text too short for a
    span stays as it is, as does one whose id is null unless it repeats itself."""
    columns = [c for c in docs.columns if c != "removed"]
    rest = [F.col(f"`{c}`") for c in columns if c not in ("doc_id", "text")]
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct(*(rest or [F.lit(0).alias("none")])).alias("rest")
    )
    spans = rows.select("doc_id", "text").where("doc_id is not null").mapInArrow(_spans, "doc_id long, span long")
    repeats = spans.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = spans.hint("merge").join(repeats.select("span", "first"), "span").where("doc_id > first")
    wanted = later.groupBy("doc_id").agg(F.collect_set("span").alias("repeated"))
    schema = f"doc_id long, text string, rest {rows.schema['rest'].dataType.simpleString()}, removed array<struct<start:long,end:long>>"
    cleaned = rows.hint("merge").join(wanted, "doc_id", "left").mapInArrow(_remove, schema)
    return cleaned.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in columns), "removed")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` without repeated passages."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
