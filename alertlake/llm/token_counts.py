"""Token counts for the sections of a document, from one encoding of the whole.

Encoding sections one by one gives other tokens than the model will see, since
tokens may cross a section's end. Here the whole text is encoded once. Token
lengths give each token's span, and the spans are joined to the sections by
interval. A token that crosses a boundary belongs to the section that holds
most of its characters, the earlier one where two hold equally many; a
document's counts thus add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.text import text_slices
from alertlake.llm.tokens import RANKS_FILE, encoder, token_lengths, vocabulary_path
from alertlake.sources.tables import table_path


def attribute(token_end: np.ndarray, section_end: np.ndarray) -> np.ndarray:
    """Section of each token, both given by ascending ends of gapless spans in
    characters. Tokens without a character of their own (later bytes of a
    character) go where the character before them ends."""
    token_start = np.concatenate(([0], token_end[:-1]))
    first = np.searchsorted(section_end, token_start, "right")
    last = np.searchsorted(section_end, token_end, "left")
    first = np.minimum(first, last)
    owner = first.copy()
    most = np.minimum(section_end[first], token_end) - token_start
    for step in range(1, int((last - first).max(initial=0)) + 1):
        section = np.minimum(first + step, last)
        held = np.minimum(section_end[section], token_end) - section_end[section - 1]
        more = (first + step <= last) & (held > most)
        owner[more], most[more] = section[more], held[more]
    return owner


def _counts(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, lengths = encoder(path), token_lengths(path)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                raw, out = data.tobytes(), []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    chars = np.concatenate(([0], np.cumsum((data[a:b] & 0xC0) != 0x80)))
                    breaks = np.flatnonzero(data[a:b] == 10) + 1
                    ends = chars[breaks if len(breaks) and breaks[-1] == b - a else np.append(breaks, b - a)]
                    ids = np.array(tokens.encode_ordinary(raw[a:b].decode()), np.int64)
                    owner = attribute(chars[np.cumsum(lengths[ids])], ends) if len(ids) else ids
                    out.append((ends, np.bincount(owner, minlength=len(ends))))
                sections = np.array([len(ends) for ends, _ in out])
                row = np.repeat(np.arange(len(out)), sections)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(np.concatenate([np.arange(n) for n in sections]), pa.int32()),
                        pa.array(np.concatenate([np.concatenate(([0], ends[:-1])) for ends, _ in out]), pa.int64()),
                        pa.array(np.concatenate([ends for ends, _ in out]), pa.int64()),
                        pa.array(np.concatenate([n for _, n in out]), pa.int64()),
                    ],
                    ["doc_id", "section", "start", "end", "n_tokens"],
                )

    return count


def section_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, section, start, end, n_tokens)`` for each line of each text.

    Sections are lines with their line feed; ``start`` and ``end`` are character
    positions. A null or empty text is one section without tokens. Rows that
    repeat an id are counted each; columns other than ``doc_id`` and ``text``
    are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _counts(ranks_path or vocabulary_path(RANKS_FILE)), "doc_id long, section int, start long, end long, n_tokens long"
    )


def count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of the table ``documents``."""
    return section_tokens(spark.read.parquet(table_path(data_dir, "documents")))
