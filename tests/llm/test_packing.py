"""Tests for harmonic bin packing, including reconstructing documents from packed sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    create_df,
    random_text,
)
from tests.support import get_query_plan
from tillhouse.llm import tokens
from tillhouse.llm.packing import (
    Piece,
    pack_harmonic_bins,
    pack_documents,
    explode_pieces,
)
from tillhouse.llm.queries import VOCABULARY_FILE, read_corpus_table, packing_plan

TOKENIZER_EDGE_CASES = [
    "It's 'S <|endoftext|>x <|ENDOFTEXT|>",
    "e ́ ΟΔΟΣ a\x1cb c\x85d",
    " lead",
    "end\n",
]
TOKENIZER_EDGE_CASES.append("the mark \x01 between words")


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed_lengths(
    lengths: list[int], capacity: int, max_padding: float
) -> list[tuple]:
    docs = (
        Piece(doc_id, 0, length, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    bins = pack_harmonic_bins(docs, capacity, max_padding)
    return [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in bins
    ]


def test_class_k_bin_holds_k_unsplit_documents():
    assert packed_lengths([7, 5, 4, 6, 4, 4, 3, 30], 12, max_padding=1) == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (1, [12]),
        (1, [12]),
        (None, [6, 3]),
    ]


@pytest.mark.parametrize("capacity", [1, 7, 512, 4096])
def test_padding_is_bounded_and_pieces_match_bin_size_class(capacity):
    rng = random.Random(capacity)
    lengths = [
        int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(min(capacity * 4, 4000))
    ]
    bins = packed_lengths(lengths, capacity, max_padding=0.02)
    assert (
        sum(sum(sizes) for _, sizes in bins)
        == sum(lengths)
        >= 0.97 * capacity * len(bins)
    )
    for size_class, sizes in bins:
        assert 0 < min(sizes) and sum(sizes) <= capacity
        assert (
            not size_class
            or [capacity // size for size in sizes] == [size_class] * size_class
        )


def test_per_word_encoding_matches_tokenizer_when_cache_is_full(
    vocabularies, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    tokenizer_json = (vocabularies / VOCABULARY_FILE).read_text()
    rng = random.Random(8)
    encoder = tokens.Encoder(tokenizer_json, by_word=True)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [""],
        *([random_text(rng, 200, 900), "", *TOKENIZER_EDGE_CASES] for _ in range(4)),
    ):
        actual = [
            ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ]
        assert actual == [encode_text(tokenizer, text) for text in texts]


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(vocabularies):
    with pytest.raises(ValueError, match="white space"):
        tokens.Encoder((vocabularies / "byte_bpe_50k.json").read_text(), by_word=True)


@pytest.mark.parametrize(
    "name, by_word", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pack_documents_round_trip(spark, vocabularies, name, by_word):
    rng = random.Random(9)
    tokenizer_path = str(vocabularies / name)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        *(random_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts), "start length offset sequence_id token_ids"
    )
    sequences = pack_documents(
        docs, tokenizer_path, end_id=2, pad_id=9, capacity=256, by_word=by_word
    )
    assert "Exchange" not in get_query_plan(sequences)

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == [
            0,
            *end_offsets,
        ]
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert (
            np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
            == [9] * padding
        )

    reconstructed = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for piece in sorted(explode_pieces(sequences).collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert reconstructed == {
        doc_id: [*encode_text(tokenizer, text), 2] for doc_id, text in enumerate(texts)
    }


def test_packing_is_independent_of_row_order(spark, vocabularies):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (1, "d e f"), (2, None)]

    def pack_rows(input_rows: list[tuple]) -> list:
        docs = create_df(spark, input_rows, "doc_id bigint, text string", parts=1)
        return pack_documents(
            docs, vocabularies / VOCABULARY_FILE, end_id=2, capacity=6
        ).collect()

    sequences = pack_rows(rows)
    assert (
        sequences == pack_rows(rows[::-1])
        and sum(row.n_tokens for row in sequences) == 13
    )
    assert pack_rows([]) == []


def test_packing_plan_covers_all_tokens_with_low_padding(spark, sample, vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / VOCABULARY_FILE))
    docs = read_corpus_table(spark, sample, "documents").collect()
    token_ids_by_doc = {
        doc.doc_id: np.array([*encode_text(tokenizer, doc.text), 2], "<u4")
        for doc in docs
    }
    pieces = packing_plan(spark, sample).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_capacity = 4096 * len({piece.sequence_id for piece in pieces})
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * total_capacity
    )
