"""TFRecord framing: each frame is a little-endian 8-byte length, its checksum, the payload and its checksum."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np

from clickmill.sources.tfrecord.checksum import masked_crc32c

SUFFIX = ".tfrecords"

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_OVERHEAD_BYTES = _HEADER_BYTES + _CHECKSUM_BYTES

# Approximate number of bytes a task verifies and decodes at a time, regardless of file size.
BLOCK_BYTES = 4 << 20
# Also cap the frames per block, since decoding a small record uses many times its size in memory.
BLOCK_FRAMES = 1 << 13
_SEARCH_BYTES = 1 << 12


@lru_cache(maxsize=1 << 16)
def _encode_header(length: int) -> bytes:
    encoded = length.to_bytes(_LENGTH_BYTES, "little")
    return encoded + masked_crc32c([encoded]).tobytes()


def frames(payloads: Sequence[bytes]) -> bytes:
    """Encode the payloads as consecutive TFRecord frames."""
    checksums = masked_crc32c(payloads).view(f"V{_CHECKSUM_BYTES}").tolist()
    return b"".join(
        part
        for payload, checksum in zip(payloads, checksums)
        for part in (_encode_header(len(payload)), payload, checksum)
    )


def _framed_size(payloads: Sequence[bytes]) -> int:
    return sum(map(len, payloads)) + _OVERHEAD_BYTES * len(payloads)


def find_header(file: BinaryIO, start: int, stop: int) -> int | None:
    """Return the first offset in ``[start, stop)`` where eight bytes are followed by their checksum, or ``None``."""
    for window_start in range(start, stop, _SEARCH_BYTES):
        file.seek(window_start)
        window = file.read(min(_SEARCH_BYTES, stop - window_start) + _HEADER_BYTES - 1)
        headers = [
            window[offset : offset + _HEADER_BYTES]
            for offset in range(len(window) - _HEADER_BYTES + 1)
        ]
        stored_checksums = np.frombuffer(
            b"".join(header[_LENGTH_BYTES:] for header in headers), "<u4"
        )
        matches = np.flatnonzero(
            masked_crc32c([header[:_LENGTH_BYTES] for header in headers])
            == stored_checksums
        )
        if matches.size:
            return window_start + int(matches[0])
    return None


class FrameScanner:
    """Iterates over a file's verified payloads in blocks, stopping at the first corrupt frame.

    Reads the frames that begin in ``[start, stop)``. ``n_frames`` is the number of frames before ``start``.
    Payload checksums before the byte offset ``verified`` are assumed to be valid.
    After the scan, ``status`` is ``ok``, ``empty``, ``truncated``, ``bad_length_crc`` or ``bad_payload_crc``.
    """

    def __init__(
        self,
        file: BinaryIO,
        file_bytes: int,
        start: int = 0,
        stop: int | None = None,
        n_frames: int = 0,
        verified: int = 0,
    ) -> None:
        file.seek(start)
        self._file, self._verified = file, verified
        self._stop = file_bytes if stop is None else min(stop, file_bytes)
        self.file_bytes = file_bytes
        self.n_frames = n_frames
        self.good_bytes = start
        self.status: str | None = None if file_bytes else "empty"

    @property
    def is_damaged(self) -> bool:
        return self.status not in ("ok", "empty")

    def finish(self) -> FrameScanner:
        """Verify the remaining frames without keeping their payloads."""
        deque(self, maxlen=0)
        return self

    def __iter__(self) -> Iterator[list[bytes]]:
        while self.status is None:
            payloads, checksums = [], []
            self.status = self._read_block(payloads, checksums)
            if self.good_bytes + _framed_size(payloads) > self._verified:
                mismatches = np.flatnonzero(
                    masked_crc32c(payloads) != np.frombuffer(b"".join(checksums), "<u4")
                )
                if mismatches.size:
                    self.status = "bad_payload_crc"
                    del payloads[mismatches[0] :]
            self.n_frames += len(payloads)
            self.good_bytes += _framed_size(payloads)
            yield payloads

    def _read_block(self, payloads: list[bytes], checksums: list[bytes]) -> str | None:
        """Append the next block's payloads and checksums. Return the final status, or ``None`` to keep scanning."""
        position = self.good_bytes
        while position < self.good_bytes + BLOCK_BYTES and len(payloads) < BLOCK_FRAMES:
            if position >= self._stop:
                return "ok"
            if position + _HEADER_BYTES > self.file_bytes:
                return "truncated"
            header = self._file.read(_HEADER_BYTES)
            length = int.from_bytes(header[:_LENGTH_BYTES], "little")
            if header != _encode_header(length):
                return "bad_length_crc"
            position += length + _OVERHEAD_BYTES
            if position > self.file_bytes:
                return "truncated"
            payloads.append(self._file.read(length))
            checksums.append(self._file.read(_CHECKSUM_BYTES))
        return None
