"""Encode texts as token IDs using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.tasks import chunk_slices

_BLOCK_BYTES = 2**22
_WORDS_PER_CALL = 500
_REMEMBERED_WORDS = 700_000
_SEPARATOR = "\x01"
_PROBE_TEXT = "It's  a\tprobe,\n\n of 12 wörds . "


class Encoder:
    """Encodes texts within a single Python worker.

    With `by_word`, each distinct word is encoded once and cached, and a text's token IDs are
    concatenated from those of its words. This is several times faster, but requires a tokenizer
    that discards whitespace and has no tokens that span it.
    """

    def __init__(self, definition: str, by_word: bool):
        # Disable tokenizer threads, as Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # An encoder from a previous job may not have been garbage collected yet.
        gc.collect()
        _release_freed_memory()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._by_word, self._mark = by_word, self._ids_of(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))
        probe = pa.array([_PROBE_TEXT])
        if by_word and not np.array_equal(
            *self._whole(probe), *self._word_by_word(probe)
        ):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot go word by word."
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text, without truncating or adding special tokens."""
        for chunk in chunk_slices(texts, _BLOCK_BYTES):
            yield from (self._word_by_word if self._by_word else self._whole)(
                texts[chunk]
            )
            _release_freed_memory()

    def _ids_of(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self._id_type)

    def _whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return map(self._ids_of, texts.to_pylist())

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        yield from np.split(ids.values.to_numpy(), text_offsets[1:-1])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for the given distinct words, encoding only cache misses."""
        # Look up cached words in the input so that the smaller of the two sets is hashed.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        _release_freed_memory()
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(new_words.slice(i, _WORDS_PER_CALL).to_pylist())
            for i in batch_starts
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, which is faster than encoding them individually."""
        ids = self._ids_of(f" {_SEPARATOR} ".join([*words, ""]))
        separator_indices = np.flatnonzero(np.isin(ids, self._mark))
        if len(self._mark) != 1 or len(separator_indices) != len(words):
            return pa.array(map(self._ids_of, words), self._ids.type)
        word_offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )
        return pa.ListArray.from_arrays(word_offsets, np.delete(ids, separator_indices))


def _release_freed_memory() -> None:
    """Release unused memory that the allocators would otherwise hold for the worker's lifetime."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
