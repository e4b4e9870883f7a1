"""Bytes-like slicing and searching over large files without loading them fully into memory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

READ_AHEAD_BYTES = 2**23


class ReadAheadBuffer:
    """A bytes-like file view that reads ahead to reduce I/O requests during sequential scans."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = READ_AHEAD_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._size)
        if start < self._start or end > self._start + len(self._held):
            read_size = min(max(end - start, self._window_bytes), self._size - start)
            self._start, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._start : end - self._start]

    def startswith(self, prefix: bytes, start: int) -> bool:
        return self[start : start + len(prefix)] == prefix

    def find(self, sub: bytes, start: int) -> int:
        step = self._window_bytes // 16
        for offset in range(start, self._size, step):
            if (match_idx := self[offset : offset + step + len(sub)].find(sub)) >= 0:
                return offset + match_idx
        return -1


@contextmanager
def streamed(uri: str) -> Iterator[ReadAheadBuffer]:
    """Open a file from its Spark URI on local disk, HDFS, S3 or Google Cloud Storage."""
    filesystem, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    with filesystem.open_input_file(path) as file:
        yield ReadAheadBuffer(file)
