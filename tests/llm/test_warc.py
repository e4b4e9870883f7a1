"""Test WARC round trips and the handling of deliberately corrupted archives."""

from __future__ import annotations

import hashlib
import random
import struct
from base64 import b32encode
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    random_text,
)
from tests.support import to_multiset
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.streamed_bytes import ReadAheadBuffer
from tillhouse.llm.warc import read_archives, resolve_revisit_records, write_archives
from tillhouse.llm.warc_frames import (
    CorruptArchiveError,
    compress_archive,
    decompress_archive,
)
from tillhouse.llm.warc_records import format_record, parse_record

PAGES_SCHEMA = "page_id bigint, url string, html string"
LIMIT = 2**20


def make_response_record(page_id: int, html: str) -> bytes:
    url = f"https://example.org/{page_id}".encode()
    return format_record(page_id, url, html.encode(), None, "2024-05-03T00:00:00Z")


@pytest.fixture(scope="module")
def records() -> list[bytes]:
    rng = random.Random(10)
    return [
        make_response_record(page_id, f"<html>{random_text(rng, 200)}</html>")
        for page_id in range(60)
    ]


def test_archive_has_dictionary_frame_and_one_frame_per_record(records):
    archive = compress_archive(records)
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    remaining = archive[8 + size :]
    for record in records:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        stream = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        assert stream.decompress(remaining) == record
        remaining = stream.unused_data
    assert remaining == b""


@pytest.mark.parametrize("with_dictionary", [False, True])
def test_reads_third_party_archives(records, with_dictionary):
    records = [*records, make_response_record(99, "a" * 400_000)]
    dictionary = zstandard.train_dictionary(4096, records) if with_dictionary else None
    dict_bytes = dictionary.as_bytes() if dictionary else b""
    dict_frame = (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
        if dict_bytes
        else b""
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"abc"
    archive = dict_frame + extension_frame.join(map(compress, records))
    assert [content for _, content in decompress_archive(archive, LIMIT)] == records


def test_corruption_is_isolated_to_affected_frames(records):
    archive = compress_archive(
        [*records, make_response_record(99, "a" * 2 * LIMIT), records[0]]
    )
    offsets = [offset for offset, _ in decompress_archive(archive, LIMIT)]
    corrupted = bytearray(archive[:-3])
    corrupted[offsets[6] - 1] ^= 0xFF
    corrupted[offsets[9]] = 0
    frames = dict(decompress_archive(bytes(corrupted), LIMIT))
    failed_indices = [
        i
        for i, offset in enumerate(offsets)
        if isinstance(frames[offset], CorruptArchiveError)
    ]
    assert failed_indices == [5, 9, 60, 61] and frames[offsets[10]] == records[10]
    streamed_frames = decompress_archive(
        ReadAheadBuffer(pa.BufferReader(corrupted), window_bytes=48), LIMIT
    )
    assert str(dict(streamed_frames)) == str(frames)
    assert "dictionary" in str(dict(decompress_archive(archive[:100], LIMIT))[0])


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date", b"Some-Date", "warc-date"),
        (b"2024-05-03T", b"May 3, 2024 ", "warc-date"),
        (b"WARC-Target-URI", b"Target", "warc-target-uri"),
        (b"Page-ID: 1", b"no colon", "no field"),
        (b"Page-ID: 1", b"WARC-Type: request", "twice"),
        (
            b"response\r\nContent-Length: ",
            b"response\r\nContent-Length: 1",
            "Content-Length",
        ),
        (
            b"response\r\nContent-Length: ",
            b"response\r\nContent-Length: -",
            "content-length",
        ),
        (b"hello", b"hello\r\n\r\nWARC/1.1", "Content-Length"),
        (b"hello", b"jello", "block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "payload-digest"),
    ],
)
def test_rejects_invalid_records(old, new, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        parse_record(make_response_record(1, "hello").replace(old, new, 1))


def test_header_names_are_case_insensitive_and_values_may_be_folded():
    folded = make_response_record(1, "hello").replace(
        b"WARC-Type: ", b"warc-type:\r\n\t"
    )
    assert parse_record(folded) == parse_record(make_response_record(1, "hello"))


def test_pages_round_trip_through_archives(spark, out, no_broadcast):
    rng = random.Random(11)
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(random_text(rng, 300) for _ in range(200)),
    ]
    htmls += ["copy"] * 150
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [
        (None, None, "copy"),
        (-5, "a b\r\nX: é", "own"),
        (-5, "a b\r\nX: é", "own"),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "payload content original"
    )
    write_archives(pages_df, out, archive_bytes=50_000)
    assert len(list(Path(out).glob("*.warc.zst"))) > 8

    actual = resolve_revisit_records(read_archives(spark, out, strict=True)).collect()
    original_ids = {0: 1} | {
        page_id: 358 for page_id, _, html in pages if html == "copy" and page_id != 358
    }
    assert to_multiset(
        (row.page_id, row.payload.decode(), row.refers_to) for row in actual
    ) == to_multiset(
        (page_id, html or "", original_ids.get(page_id)) for page_id, _, html in pages
    )
    assert {row.url for row in actual if row.page_id in (None, -5)} == {
        "about:blank",
        "a%20b%0D%0AX:%20%C3%A9",
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    pages = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    write_archives(create_df(spark, pages, PAGES_SCHEMA), out, min_revisit_bytes=3)
    revisits_df = read_archives(spark, out).filter("record_type = 'revisit'")
    assert [row.page_id for row in revisits_df.collect()] == [3]


def test_corruption_is_reported_or_raises_in_strict_mode(spark, records, tmp_path):
    (tmp_path / "a 50%.warc.zst").write_bytes(
        compress_archive([*records, b"not a record"])
    )
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [row.page_id for row in rows] == [*range(60), None] and "version" in rows[
        -1
    ].error
    assert read_archives(spark, str(tmp_path), whole_bytes=100).collect() == rows
    with pytest.raises(Exception, match="is damaged at byte"):
        read_archives(spark, str(tmp_path), strict=True).count()


@pytest.mark.parametrize("htmls", [[], ["é", None, "é"]])
def test_job_reports_full_payload_size_and_digest_for_revisits(spark, out, htmls):
    pages_df = create_df(
        spark,
        [(page_id, "u", html) for page_id, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    pages_df.write.parquet(f"{out}/pages.parquet")
    payload_digest, empty_digest = (
        b32encode(hashlib.sha1(text.encode()).digest()).decode() for text in ("é", "")
    )
    expected = [
        (0, 2, payload_digest, "revisit", 2),
        (1, 0, empty_digest, "response", None),
    ]
    expected.append((2, 2, payload_digest, "response", None))
    assert (
        sorted(archived_pages(spark, out).drop("url").collect())
        == expected[: len(htmls)]
    )
