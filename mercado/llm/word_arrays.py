"""Words of Arrow text columns as numpy arrays.

Splitting and hashing run over the raw UTF-8 bytes of many texts at once, so a
word costs a few array operations instead of a Python object.  A word is a run
of bytes other than space and ``\\t\\n\\v\\f\\r``, as in ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
# The inverses of odd numbers modulo 2**64.
_INVERSES = tuple(np.uint64(pow(int(b), -1, 2**64)) for b in _BASES)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def powers(n: int, base: int = 0, inverse: bool = False) -> np.ndarray:
    """The first n powers of a hash base (or of its inverse) modulo 2**64."""
    known = _powers.get((base, inverse))
    if known is None or len(known) < n:
        values = np.full(max(n, BLOCK_BYTES + 1), (_INVERSES if inverse else _BASES)[base], dtype=np.uint64)
        values[0] = 1
        known = _powers[base, inverse] = np.cumprod(values, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts, ends, base: int) -> np.ndarray:
    """Polynomial hashes of values[start:end] for every pair, from prefix sums."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values), base), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, base, inverse=True)[starts])


@dataclass
class WordBlock:
    """The words of rows lo..hi of a text column.

    ``first[i]:first[i + 1]`` are row ``lo + i``'s words in ``hashes``, and in
    ``starts`` and ``ends``, which index ``data``, the block's bytes.
    """

    lo: int
    hi: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(lo, hi, bytes, offsets) of runs of rows that hold about block_bytes; a longer text is a block alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def word_blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[WordBlock]:
    """Split and hash all words of a text column; fold_case reads A-Z as a-z."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    for lo, hi, data, offsets in text_blocks(texts):
        inside = _IN_WORD[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside
        before[offsets] = False  # a text's first word does not continue the text before it
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = inside
        after[offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        first = np.searchsorted(starts, offsets)
        yield WordBlock(lo, hi, first, _range_hashes(values[data], starts, ends, 0), starts, ends, data)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int, base: int = 0) -> np.ndarray:
    """Hashes of the width consecutive words from each start."""
    return _range_hashes(hashes, starts, starts + width, base)
