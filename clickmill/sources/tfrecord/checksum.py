"""Vectorized masked CRC-32C for batches of byte strings.

Because CRCs are linear, messages can be split into fixed-size chunks that are checksummed together.
Each chunk's register is then shifted by the bytes remaining in its message, and the results are XORed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_CHUNK_BYTES = 64


@cache
def _zero_shift_tables(power: int) -> np.ndarray:
    """Build lookup tables that advance a register's low and high 16 bits by ``2**power`` zero bytes."""
    if power > 0:
        return _shift_by_power_of_two(_zero_shift_tables(power - 1), power - 1)
    halfwords = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([halfwords, halfwords << 16])
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


def _shift_by_power_of_two(registers: np.ndarray, power: int) -> np.ndarray:
    low_table, high_table = _zero_shift_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


def _shift_by_zero_bytes(registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    for power in range(int(n_bytes.max()).bit_length()):
        indices = np.flatnonzero(n_bytes & (1 << power))
        registers[indices] = _shift_by_power_of_two(registers[indices], power)
    return registers


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    if not messages:
        return np.empty(0, np.uint32)
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    n_chunks = lengths // _CHUNK_BYTES + 1
    # Left-padding is safe because zero bytes do not change a zero-initialized register.
    padded = b"".join(
        [
            m.rjust(size, b"\0")
            for m, size in zip(messages, (n_chunks * _CHUNK_BYTES).tolist())
        ]
    )
    chunks = np.frombuffer(padded, "<u4").reshape(-1, _CHUNK_BYTES // 4)
    registers = np.zeros(len(chunks), np.uint32)
    for words in chunks.T:
        registers = _shift_by_power_of_two(registers ^ words, 2)

    end_offsets = n_chunks.cumsum()
    trailing_bytes = (
        end_offsets.repeat(n_chunks) - np.arange(1, len(chunks) + 1)
    ) * _CHUNK_BYTES
    checksums = np.bitwise_xor.reduceat(
        _shift_by_zero_bytes(registers, trailing_bytes), end_offsets - n_chunks
    )
    return ~(
        checksums
        ^ _shift_by_zero_bytes(np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths)
    )


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + _MASK_DELTA).astype("<u4")
