"""Pack tokenised documents into training sequences using harmonic bin packing.

A piece longer than 1/(k+1) and at most 1/k of the capacity has size class k, and a class k sequence
is closed once it holds k pieces. See Lee and Lee, "A simple on-line bin-packing algorithm", 1985.
The size class depends only on piece length, so each task packs its own partition with one open
sequence per class and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_batches, sanitise_text
from tillhouse.llm.tokens import Encoder

ID_TYPE = np.dtype("<u4")
_PIECE_TYPE = (
    "struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>"
)
_SEQUENCE_SCHEMA = (
    f"size_class int, n_tokens int, token_ids binary, pieces array<{_PIECE_TYPE}>"
)


class Piece(NamedTuple):
    """A slice of token `ids` beginning at index `start` of a document with `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split after `length` tokens, copying the head so it does not keep a batch in memory."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length].copy()), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 4096,
    max_padding: float = 0.02,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise `docs(doc_id, text)` and pack each token into exactly one sequence.

    Returns one row per sequence, with `sequence_id` (unique but not consecutive), `size_class`,
    `n_tokens`, `token_ids` (little-endian uint32, padded to `capacity` unless the token count is a
    power of two) and `pieces` (see `explode_pieces`). `end_id` is appended to every document.

    A document is split only if it exceeds the capacity, or if its slot in a sequence would need
    more padding than `max_padding` times its length. With `max_padding=1`, short documents stay
    whole. Each task repacks its partially filled sequences into ones with a null `size_class`.

    Every row is treated as a document, even if its ID is null or duplicated. Null text is treated
    as empty and other columns are ignored. See `Encoder` for `by_word`.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(
                tokenizer_bc.value["definition"], by_word
            )
        encoder = tokenizer_bc.value["encoder"]
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, end_token]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for size_class, pieces in pack_harmonic_bins(
            encode_documents(batches), capacity, max_padding
        ):
            yield size_class, *_build_sequence(pieces, capacity, pad_id)

    # Sort within partitions so that a retried task produces the same sequences.
    input_df = docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    packed_df = map_batches(
        input_df.sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return packed_df.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `length`, document `start` and sequence `offset`."""
    id_bytes = ID_TYPE.itemsize
    piece_tokens = F.substring(
        "token_ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_tokens.alias("token_ids"),
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield (size_class, pieces) for each bin as soon as it is full, then repack the leftovers."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for document in documents:
        for piece in _split_piece(document, capacity, max_padding):
            size_class = capacity // len(piece.ids)
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    leftovers = (
        piece for size_class in sorted(open_bins) for piece in open_bins[size_class]
    )
    yield from (
        (None, pieces) for pieces in _pack_next_fit(leftovers, capacity, max_padding)
    )


def _split_piece(
    remainder: Piece, capacity: int, max_padding: float
) -> Iterator[Piece]:
    """Split off pieces that exactly fill a slot until the remainder is within the padding limit."""
    while length := min(len(remainder.ids), capacity):
        size_class = capacity // length
        if capacity / size_class - length > max_padding * remainder.doc_tokens:
            length = capacity // (size_class + 1)
        piece, remainder = remainder.split(length)
        yield piece


def _pack_next_fit(
    pieces: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack bins using next-fit, splitting a piece if the bin would otherwise exceed `max_padding`."""
    current_bin, free_space = [], capacity
    for piece in pieces:
        if len(piece.ids) > free_space:
            if free_space > max_padding * capacity:
                head, piece = piece.split(free_space)
                current_bin.append(head)
            yield current_bin
            current_bin, free_space = [], capacity
        current_bin.append(piece)
        free_space -= len(piece.ids)
    if current_bin:
        yield current_bin


def _build_sequence(
    pieces: list[Piece], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    ids = np.full(capacity, pad_id, ID_TYPE)
    piece_metadata = []
    offset = 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        ids[offset : offset + len(piece.ids)] = piece.ids
        offset += len(piece.ids)
    return (
        offset,
        (ids[:offset] if offset.bit_count() == 1 else ids).tobytes(),
        piece_metadata,
    )
