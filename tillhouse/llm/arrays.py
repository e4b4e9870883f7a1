"""NumPy helpers for ragged, sorted and compressed integer arrays."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import zstandard

# Per-array header: element count and byte width of the largest value.
_COLUMN_HEADER_FORMAT = "<IB"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by each value array summed by key."""
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    # Downcast because NumPy radix-sorts narrow integer types, which is several times faster.
    keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(keys, kind="stable")
    for start, length in zip(*find_runs(keys[order])):
        yield int(keys[order[start]]), order[start : start + length]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 64-bit integer arrays into one compressed blob that stores small values compactly.

    Each array is compressed one byte plane at a time, starting with the least significant bytes.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    chunks = []
    for array in arrays:
        values = np.ascontiguousarray(array, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(
                struct.pack(_COLUMN_HEADER_FORMAT, len(values), byte_width)
            )
        )
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks.append(compressor.compress(np.ascontiguousarray(plane).data))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(chunks) + compressor.flush()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays encoded by `pack_arrays`."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(data):
        length, byte_width = struct.unpack_from(_COLUMN_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_COLUMN_HEADER_FORMAT)
        values = np.zeros(length, "<i8")
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(values)
    return arrays
