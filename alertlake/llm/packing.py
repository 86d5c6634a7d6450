"""Documents as token sequences of one length, packed with little padding.

Each document's tokens end with an end-of-text id. Only documents longer than
a sequence are cut, into full sequences and one shorter first piece.

Packing keeps the number of open sequences for each remaining gap. A piece
goes where the sum of the squares of these counts becomes smallest, which
keeps gaps of all sizes at hand and so fills most sequences to the last token.
A new sequence is opened only for a piece that fits no gap. Pieces of
sequences that stayed open are packed again, a fixed number of times.

Pieces are dealt at random into shards of a fixed expected size, each packed
in one task, so time and memory of a task don't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.text import text_slices
from alertlake.llm.tokens import RANKS_FILE, encoder, vocabulary_path
from alertlake.session import materialize
from alertlake.sources.tables import table_path

CAPACITY = 1024
END_OF_TEXT = 2
SHARD_PIECES = 50_000
#: Times that the pieces of open sequences are packed again.
PASSES = 16
#: Above any change of the sum of squares.
NO_GAP = 1 << 40


def _encode(path: str, capacity: int, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                raw = data.tobytes()
                ids = [np.array([*tokens.encode_ordinary(raw[a:b].decode()), end_id], "<u4") for a, b in zip(offsets[:-1], offsets[1:])]
                total = np.array([len(x) for x in ids])
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = total[row] - (pieces[row] - 1 - piece) * capacity
                start = np.where(piece == 0, 0, end - capacity)
                bounds = np.concatenate(([0], np.cumsum(end - start) * 4)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(end - start, pa.int64()),
                        pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return encode


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every text as pieces of at most
    ``capacity`` tokens, ``ids`` as unsigned little-endian 32-bit numbers.

    A null or empty text is the end-of-text id alone. Rows that repeat an id
    are encoded each; columns other than ``doc_id`` and ``text`` are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encode(ranks_path, capacity, end_id), "doc_id long, piece int, start long, length long, ids binary"
    )


def _squares_pass(length: list[int], order: list[int], capacity: int) -> tuple[list[list[int]], list[tuple[int, list[int]]]]:
    """Full sequences, and open ones with their gaps, as lists of pieces."""
    count = np.zeros(capacity + 1, np.int64)
    opened: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    full = []
    for i in order:
        size = length[i]
        gaps, after = count[size:capacity], count[: capacity - size]
        change = np.where(gaps > 0, 2 * (after - gaps) + 2, NO_GAP)
        if count[size]:
            change[0] = 1 - 2 * count[size]
        best = int(change.argmin())
        if change[best] < NO_GAP:
            gap = best + size
            count[gap] -= 1
            pieces = opened[gap].pop()
        else:
            gap, pieces = capacity, []
        pieces.append(i)
        gap -= size
        if gap:
            count[gap] += 1
            opened[gap].append(pieces)
        else:
            full.append(pieces)
    return full, [(gap, pieces) for gap in range(1, capacity) for pieces in opened[gap]]


def fill_sequences(length: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers; no sequence exceeds ``capacity``."""
    sizes = length.tolist()
    done = [[i] for i in np.flatnonzero(length == capacity).tolist()]
    left = np.flatnonzero(length < capacity)
    shuffled = np.random.default_rng(len(length))
    best = None
    for turn in range(PASSES):
        if not len(left):
            break
        order = left[np.argsort(-length[left], kind="stable")] if turn % 2 == 0 else shuffled.permutation(left)
        full, opened = _squares_pass(sizes, order.tolist(), capacity)
        whole = done + full + [pieces for _, pieces in opened]
        if best is None or len(whole) < len(best):
            best = whole
        allowed = turn // 2
        done += full + [pieces for gap, pieces in opened if gap <= allowed]
        left = np.array([i for gap, pieces in opened if gap > allowed for i in pieces], np.int64)
    return done if best is None or (not len(left) and len(done) < len(best)) else best


def _pack(capacity: int):
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("start", "ascending")])
        length = rows.column("length").to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n, pieces in enumerate(fill_sequences(length, capacity)):
            sequence[pieces] = n
            offset[pieces] = np.cumsum(length[pieces]) - length[pieces]
        sequence += key[0].as_py() << 32
        return rows.drop_columns("shard").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence each piece
    stands in, and where. Other columns come along. ``length`` must lie
    between 1 and ``capacity``; pieces of a sequence follow each other gapless
    from 0."""
    stored = materialize(pieces, "pieces")
    shards = max(1, -(-stored.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    return stored.select("*", shard).groupBy("shard").applyInArrow(_pack(capacity), f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a
    CRC-32 of its ids to check a training file against."""
    pieces = token_pieces(docs, ranks_path or vocabulary_path(RANKS_FILE), capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def pack_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` packed into sequences of at most 1024 tokens."""
    return packed_documents(spark.read.parquet(table_path(data_dir, "documents")))
