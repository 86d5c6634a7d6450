"""Packing, token counts and byte-level BPE against the tokenizer libraries."""

import bisect
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from alertlake.llm import byte_bpe, packing, token_counts, tokens

# made-up texts: odd white space, several scripts, special strings, a text without words and a long one
TEXTS = [None, "", " ", "Hello  world\n\nit's 2024", "naïve café — 東京 🙂\t x", "<|endoftext|> is text", "a\n", "\n\n", "word " * 5000, "x" * 3000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_pieces_hold_all_tokens_and_fill_sequences_gapless(docs, ids):
    covered, sequences = defaultdict(int), defaultdict(list)
    for r in packing.packed_documents(docs).collect():
        piece = np.array([*ids[r.doc_id], 2][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 1024
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) + 1 for i, x in enumerate(ids)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == -(-sum(covered.values()) // 1024)


def test_squares_pack_close_to_the_least_number_of_sequences():
    length = np.random.default_rng(1).integers(1, 1024, 5000)
    packed = packing.fill_sequences(length, 1024)
    assert sorted(i for s in packed for i in s) == list(range(5000))
    assert max(length[s].sum() for s in packed) <= 1024
    gaps: list[int] = []
    best_fit = 0
    for size in sorted(length.tolist(), reverse=True):
        at = bisect.bisect_left(gaps, size)
        best_fit += at == len(gaps)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 1024) - size)
    assert len(packed) <= 1.01 * best_fit


def test_section_counts_add_up_to_the_whole_text(docs, ids):
    total, end = defaultdict(int), {}
    for r in token_counts.section_tokens(docs).orderBy("doc_id", "section").collect():
        assert r.start == end.get(r.doc_id, 0)
        end[r.doc_id] = r.end
        total[r.doc_id] += r.n_tokens
    assert total == {i: len(x) for i, x in enumerate(ids)}
    assert end == {i: len(t or "") for i, t in enumerate(TEXTS)}


def test_a_crossing_token_goes_to_the_section_with_most_of_it():
    assert token_counts.attribute(np.array([2, 5, 6]), np.array([3, 6])).tolist() == [0, 1, 1]
    assert token_counts.attribute(np.array([2, 4]), np.array([1, 4])).tolist() == [0, 1]
    assert token_counts.attribute(np.array([7]), np.array([1, 5, 7])).tolist() == [1]


def test_built_model_encodes_as_the_ranks_do_and_decodes_back(docs):
    encoder = tokens.encoder(tokens.vocabulary_path(byte_bpe.MULTILINGUAL_RANKS_FILE))
    rows = byte_bpe.encoding_digests(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = encoder.encode_ordinary(TEXTS[r.doc_id] or "")
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(docs):
    none = docs.where("false")
    assert packing.packed_documents(none).count() == 0
    assert token_counts.section_tokens(none).count() == 0
    assert byte_bpe.encoding_digests(none).count() == 0
