"""Pack batches of texts into one NumPy array for vectorised tokenisation and hashing within a task."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.arrays import counts_to_offsets, mix64, segment_sums

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 17
WHITE_SPACE = b" \t\n\v\f\r"
# A block holding one long text is processed in chunks of this many code units to bound temporary array sizes.
_PIECE_UNITS = 3 * BLOCK_BYTES

# Character class bit flags. Whitespace has no bits set.
LOWER, UPPER, MARK, DIGIT, STOP, EXCLAMATION, PAUSE, SYMBOL = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER

_KIND_OF_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "Cf": MARK,
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "P": PAUSE,
    "Z": 0,
}
_KIND_OF_CHARACTERS = {
    WHITE_SPACE.decode(): 0,
    ".?…。？؟।": STOP,
    "!！": EXCLAMATION,
    "#%&*/@\\_{}": SYMBOL,
}
# Unicode has no letters, digits or punctuation beyond its fourth plane.
_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _character_kind_table() -> np.ndarray:
    categories = [unicodedata.category(chr(code)) for code in range(_CODE_POINTS)]
    kind_by_category = {
        name: _KIND_OF_CATEGORY.get(name, _KIND_OF_CATEGORY.get(name[0], SYMBOL))
        for name in set(categories)
    }
    kinds = np.array([kind_by_category[name] for name in categories], np.uint8)
    for characters, kind in _KIND_OF_CHARACTERS.items():
        kinds[list(map(ord, characters))] = kind
    return kinds


@cache
def _lowercase_table() -> np.ndarray:
    codes = np.arange(_CODE_POINTS, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_character_kind_table() == UPPER)
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes


@cache
def _block_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(4 * BLOCK_BYTES, base, np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    cached_powers = _block_powers(base)
    return (
        cached_powers[:n]
        if n <= len(cached_powers)
        else np.cumprod(np.full(n, base, np.uint64))
    )


class SpanHasher:
    """Compute the polynomial hash of any span of an array in O(1). Spans with equal content have equal hashes."""

    def __init__(self, units: np.ndarray) -> None:
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(_HASH_BASE, len(units) + 1)[1:], out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(units) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the rolling hash of each window of ``length`` units. Only the high bits are well mixed."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``SpanHasher.spans`` for ascending starts and ends, holding one chunk's prefix sums at a time."""
    hashes = np.zeros(len(starts), np.uint64)
    scales = np.empty(len(starts), np.uint64)
    carry = np.uint64(0)
    inverse = pow(_HASH_BASE, -1, 2**64)
    for offset in range(0, len(units) + 1, _PIECE_UNITS):
        chunk, chunk_bounds = units[offset : offset + _PIECE_UNITS], [
            offset,
            offset + _PIECE_UNITS,
        ]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * _powers(_HASH_BASE, len(chunk) + 1)[1:], out=prefix_sums[1:])
        if offset:
            prefix_sums = (
                prefix_sums * np.uint64(pow(_HASH_BASE, offset, 2**64)) + carry
            )
        starting_spans, ending_spans = (
            slice(*np.searchsorted(positions, chunk_bounds))
            for positions in (starts, ends)
        )
        local_starts = starts[starting_spans] - offset
        carry = prefix_sums[-1]
        hashes[starting_spans] -= prefix_sums[local_starts]
        hashes[ending_spans] += prefix_sums[ends[ending_spans] - offset]
        scales[starting_spans] = _powers(inverse, len(prefix_sums))[
            local_starts
        ] * np.uint64(pow(inverse, offset, 2**64))
    return mix64(np.multiply(hashes, scales, out=hashes))


def _translate_codes(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each code in ``table``. Works in chunks because NumPy first upcasts the indices to 64 bits."""
    translated = np.empty(len(codes), table.dtype)
    for offset in range(0, len(codes), _PIECE_UNITS):
        chunk = slice(offset, offset + _PIECE_UNITS)
        table.take(codes[chunk], mode="clip", out=translated[chunk])
    return translated


@dataclass(frozen=True)
class Spans:
    """Ordered spans of a block, such as its words. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` for each text."""
        return segment_sums(values, self.bounds)


@dataclass(frozen=True)
class Texts:
    """A block of concatenated texts, as bytes or code points. A newline follows each, so no word spans two texts."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        return cls(
            np.frombuffer(b"\n".join([*texts, b""]), np.uint8),
            counts_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def pieces(self) -> Iterator[Texts]:
        """Yield consecutive byte chunks that end in whitespace. Texts outside a chunk appear in it as empty."""
        start = 0
        while start < len(self.units):
            end = (
                re.compile(rb"\s")
                .search(self.units.data, min(start + _PIECE_UNITS, len(self.units)) - 1)
                .end()
            )
            yield Texts(self.units[start:end], self.bounds.clip(start, end) - start)
            start = end

    def decoded(self) -> Texts:
        """Decode the texts to code points, replacing invalid UTF-8 with U+FFFD."""
        data = self.units.tobytes()
        bounds = self.bounds.tolist()
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return Texts(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            counts_to_offsets(list(map(len, texts))),
        )

    def kinds(self) -> np.ndarray:
        return _translate_codes(self.units, _character_kind_table())

    def lower_case(self) -> np.ndarray:
        return _translate_codes(self.units, _lowercase_table())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of units selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())


def blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a non-null binary column into (row slice, block) pairs. A text over ``max_bytes`` gets its own block."""
    bounds = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end), Texts.of(texts[start:end].to_pylist())
        start = end


@dataclass(frozen=True)
class NormalisedTexts:
    """A block's words, ASCII-lowercased and each followed by one space, along with their original spans."""

    data: np.ndarray
    starts: np.ndarray
    words: Spans

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> NormalisedTexts:
        """Lowercase A-Z, then split into words on the ``separators`` bytes, which must include all whitespace."""
        table = (
            bytes(range(256))
            .lower()
            .translate(bytes.maketrans(separators, b" " * len(separators)))
        )
        translated = np.frombuffer(texts.units.tobytes().translate(table), np.uint8)
        keep_mask = translated != ord(" ")
        words = texts.runs(keep_mask)
        keep_mask[words.ends] = True
        return cls(
            translated[keep_mask],
            counts_to_offsets(words.ends - words.starts + 1),
            words,
        )


def count_words(texts: Texts) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    return texts.runs(
        (texts.units != ord(" "))
        & ((texts.units < ord("\t")) | (texts.units > ord("\r")))
    ).counts
