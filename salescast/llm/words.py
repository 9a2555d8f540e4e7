"""Word and byte fingerprints shared by the text operators.

Words are maximal runs of characters other than the space and the controls
U+0009 to U+000D.  All work is done on the UTF-8 bytes of one text at a time
with NumPy, so memory follows the longest text and not the table.
"""

from __future__ import annotations

import numpy as np

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.RandomState(20_231)
_BYTE_VALUES = _RANDOM.randint(0, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    have = _powers.get("n", 0)
    if have < n:
        size = max(n, 2 * have, 1 << 14)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
        _powers["n"] = size
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which any stretch can be fingerprinted."""
    up, _ = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return sums


def stretches(sums: np.ndarray, starts, ends) -> np.ndarray:
    """Fingerprints of the stretches [start, end) behind ``prefix_sums``."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; of a missing one, none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    gaps = np.ones(len(data) + 2, dtype=bool)
    gaps[1:-1] = _SEPARATOR[data]
    return np.flatnonzero(gaps[:-1] & ~gaps[1:]), np.flatnonzero(~gaps[:-1] & gaps[1:])


def word_fingerprints(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprints, starts, ends) of the words; ``fold_case`` treats A-Z as a-z."""
    starts, ends = word_bounds(data)
    sums = prefix_sums((_BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES)[data])
    return stretches(sums, starts, ends), starts, ends


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, for fingerprints of byte strings."""
    return _BYTE_VALUES[data]


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct fingerprints of the word shingles of a lower-cased text.

    A text with fewer words than ``size`` is one shingle; one without words has
    none.  Only A-Z are lower-cased.
    """
    words, _, _ = word_fingerprints(text_bytes(text), fold_case=True)
    if not len(words):
        return words
    sums = prefix_sums(words)
    size = min(size, len(words))
    starts = np.arange(len(words) - size + 1)
    return np.unique(stretches(sums, starts, starts + size))


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
