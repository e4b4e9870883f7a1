"""Compress and decompress the Zstandard frames of a web archive.

See the IIPC's "Zstandard compression for WARC files" and, for the frame layout, RFC 8878.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import zstandard

from tillhouse.llm.streamed_bytes import ReadAheadBuffer

Archive = bytes | ReadAheadBuffer

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = 0x184D2A5D
# The first of the 16 consecutive magic numbers that identify skippable frames.
_SKIPPABLE_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_MAX_DICTIONARY_BYTES = 2**23

_DICTIONARY_BYTES = 2**16
_DICTIONARY_SAMPLES = 512
_SAMPLE_BYTES = 2**14

# Header of a skippable frame with a one-byte payload, which the writer must append.
TRAILER_FRAME_HEADER = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, 1)


class CorruptArchiveError(ValueError):
    """Raised when part of an archive does not conform to the format."""


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into its own frame, preceded by a dictionary trained on the records.

    The dictionary is omitted if there are too few records to train one.
    """
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: len(records) // _DICTIONARY_SAMPLES + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        dict_bytes = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dict_frame = (
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dict_bytes))
            + dict_bytes
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def decompress_archive(
    archive: Archive, max_bytes: int
) -> Iterator[tuple[int, bytes | CorruptArchiveError]]:
    """Yield (offset, content) for each data frame, or (offset, error) if it cannot be read."""
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(archive))
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield 0, CorruptArchiveError(f"bad dictionary: {error}")
        return
    offset = 0
    while 0 <= offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
            if archive.startswith(_FRAME_MAGIC, offset):
                yield offset, _decompress_frame(
                    decompressor, archive[offset:end], max_bytes
                )
            offset = end
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield offset, CorruptArchiveError(f"bad frame: {error}")
            offset = archive.find(_FRAME_MAGIC, offset + 1)


def _read_dictionary(archive: Archive) -> zstandard.ZstdCompressionDict | None:
    if int.from_bytes(archive[:4], "little") != _DICTIONARY_MAGIC:
        return None
    dict_bytes = archive[_SKIPPABLE_HEADER_BYTES : _find_frame_end(archive, 0)]
    if dict_bytes.startswith(_FRAME_MAGIC):
        dict_bytes = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_bytes, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(dict_bytes)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError(f"it holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_frame_end(archive: Archive, offset: int) -> int:
    """Return the end offset of the frame at `offset`, computed from its frame and block headers."""

    def read_uint(start: int, width: int) -> int:
        return int.from_bytes(archive[start : start + width], "little")

    if read_uint(offset, 4) & ~0xF == _SKIPPABLE_MAGIC:
        end = offset + _SKIPPABLE_HEADER_BYTES + read_uint(offset + 4, 4)
    elif archive.startswith(_FRAME_MAGIC, offset):
        header = archive[offset : offset + _MAX_FRAME_HEADER_BYTES]
        end = offset + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = read_uint(end, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else size)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise CorruptArchiveError("no frame starts here")
    if end > len(archive):
        raise CorruptArchiveError("it is cut off")
    return end
