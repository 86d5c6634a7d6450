"""Byte-level BPE through a sentencepiece model built from a vocabulary of ranks.

No model is trained. Each byte becomes one character, each token of the
vocabulary one piece whose score is its negative rank, and normalisation leaves
the text as it is; the merges are then those of the vocabulary. Texts are split
into pre-tokens first and each distinct pre-token is encoded once while it
stays in a bounded cache. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from alertlake.llm.text import text_slices
from alertlake.llm.tokens import SPLIT, read_ranks, vocabulary_path
from alertlake.sources.tables import table_path

#: The byte-level vocabulary for many languages.
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: First of 256 characters that stand for the bytes.
FIRST_CHARACTER = 0x100
CACHED_PRE_TOKENS = 200_000


def as_characters(data: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + byte) for byte in data)


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the id after the last is unknown."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.normalizer_spec.name = "identity"
    for switch in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, switch, False)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece=as_characters(token), score=-rank, type=model_pb2.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class Codec:
    """Encodes pre-tokens and decodes ids of one vocabulary."""

    def __init__(self, ranks_path: str) -> None:
        self.ranks = read_ranks(ranks_path)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(self.ranks))
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.tokens = [token for token, _ in sorted(self.ranks.items(), key=lambda x: x[1])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        parts = [self.split.findall(text) for text in texts]
        if len(self.known) > CACHED_PRE_TOKENS:
            self.known = {}
        new = list(set().union(*parts).difference(self.known))
        raw = [part.encode() for part in new]
        # a pre-token that is itself in the vocabulary is never merged
        whole = [self.ranks.get(token) for token in raw]
        merged = iter(self.processor.encode([as_characters(t) for t, rank in zip(raw, whole) if rank is None], num_threads=1))
        for part, rank in zip(new, whole):
            self.known[part] = array("i", next(merged) if rank is None else (rank,)).tobytes()
        return [b"".join(map(self.known.__getitem__, found)) for found in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def codec(ranks_path: str) -> Codec:
    """The codec of a vocabulary, built once for each process."""
    return Codec(ranks_path)


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                raw = data.tobytes()
                ids = codec(path).encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), flat)], ["doc_id", "ids"])

    return encode


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)`` with the token ids of each whole text.

    A null or empty text has no ids. Rows that repeat an id are encoded each;
    columns other than ``doc_id`` and ``text`` are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_encode(ranks_path), "doc_id long, ids array<int>")


def decode_ids(ranks_path: str):
    """A column function from an array of ids to the bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        flat, bounds = ids.flatten().to_numpy(), np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
        return pa.array([codec(ranks_path).decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

    return decode


def encoding_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count of each text and digests of its ids and of their decoded
    bytes, to compare encodings without moving them."""
    path = ranks_path or vocabulary_path(MULTILINGUAL_RANKS_FILE)
    return encode_texts(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(path)("ids"), 256).alias("decoded_sha256"),
    )


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the table ``documents`` in the multilingual vocabulary."""
    return encoding_digests(spark.read.parquet(table_path(data_dir, "documents")))
