"""Byte-level BPE vocabularies in rank files (base64 token, space, rank per line)."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

# The split pattern that belongs to the byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks(path), special_tokens={})


def encode(path: str, text: bytes) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit integers; nothing in it is a special token."""
    return np.asarray(encoding(path).encode_ordinary(text.decode("utf-8", "replace")), "<u4")


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The raw bytes of each id."""
    table = [b""] * (max(ranks(path).values()) + 1)
    for token, rank in ranks(path).items():
        table[rank] = token
    return table
