"""Byte-level BPE encoders from vocabulary files, loaded once for each process."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

#: How the vocabularies of ranks split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The byte-level vocabulary of 50,256 entries that most jobs count tokens in.
RANKS_FILE = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder without special tokens: their strings are ordinary text."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


@functools.lru_cache(maxsize=4)
def token_lengths(path: str) -> np.ndarray:
    """Bytes of each token id."""
    ranks = read_ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return lengths
