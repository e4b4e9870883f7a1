"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix64, run_indices, run_offsets, find_runs

SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if c.isascii() and is_separator(c) else c.lower() for c in characters
    )


_WHITESPACE_TRANSLATION_TABLE = build_translation_table(bytes.isspace)


def encode_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte array translated by `table`, and their boundary offsets.

    The offsets are the start of each text followed by the end of the last. Each text is padded
    with one leading and two trailing spaces, which are included in its range.
    """
    padded = [b" %b  " % text for text in texts.cast(pa.large_binary()).to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    return np.frombuffer(b"".join(padded).translate(table), np.uint8), offsets


def grams(data: np.ndarray, width: int) -> np.ndarray:
    """Return the n-gram of `width` bytes (4 or 8) at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.full(width, SPACE, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in text order, and the word count of each text.

    Words are split on ASCII whitespace, and A-Z is lowercased.
    """
    data, offsets = encode_texts(texts, _WHITESPACE_TRANSLATION_TABLE)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Hash words in 8-byte chunks, mixing each chunk with its distance from the end of the word.
    n_chunks = (ends - starts + 7) >> 3
    remaining = np.repeat(ends - starts, n_chunks) - 8 * run_offsets(n_chunks)
    chunks = (
        grams(data, 8)[np.repeat(ends, n_chunks) - remaining]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = mix64(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)
    return np.add.reduceat(hashes, np.cumsum(n_chunks) - n_chunks), np.diff(
        starts.searchsorted(offsets)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer than `width` words forms a single shingle; a text with no words has none.
    """
    word_hashes, counts = hash_words(texts)
    # Zero-pad each text to complete a short text's only shingle and keep shingles from spanning texts.
    padded = np.zeros(len(word_hashes) + (len(counts) + 1) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + run_indices(counts) * width] = word_hashes
    combined = padded[:-width]
    for offset in range(1, width):
        combined = combined * _HASH_MULTIPLIER + padded[offset : offset - width]
    shingles = mix64(combined).view(np.int64)

    starts = np.cumsum(counts + width) - counts - width
    ends = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[find_runs(hashes)[0]] for hashes in sorted_shingles]
