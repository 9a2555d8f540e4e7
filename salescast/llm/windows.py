"""Indexes over a shard's stretches, searched backwards window by window.

Suffixes are sorted by as many symbols as a window has; equal ones keep the
order of the documents.  The symbols before them form a Burrows-Wheeler
transform of bounded depth, on which backward search works for patterns up to a
window's length, and the first suffix of an interval belongs to the earliest
document that holds the pattern.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from salescast.llm.words import byte_values, prefix_sums, stretches


def sorted_places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) in the order of the keys, none of them negative.

    Where a key and its place fit into 63 bits, they are sorted as one number, which
    is several times faster than sorting places by their keys."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)) >> 63 - bits:
        order = np.argsort(key)
        return order, key[order]
    both = np.sort(key << bits | np.arange(len(key)))
    return both & (1 << bits) - 1, both >> bits


def sorted_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, heads): positions sorted by their first ``depth`` codes, then by
    position, and which of them differ from the one before in the first depth - 1.

    Ranks of prefixes double in length with every sort; the first sort packs as
    many codes as fit beside a place.
    """
    n, bits = len(codes), max(1, int(codes.max(initial=0)).bit_length())
    length = min(depth - 1, max(1, (63 - n.bit_length()) // bits))
    padded = np.concatenate([codes.astype(np.int64), np.zeros(depth, dtype=np.int64)])
    key = np.zeros(n, dtype=np.int64)
    for i in range(length):
        key = (key << bits) | padded[i : i + n]

    def ranks(key: np.ndarray) -> np.ndarray:
        order, key = sorted_places(key)
        rank = np.zeros(n + depth, dtype=np.int64)
        rank[order] = np.cumsum(np.append(1, key[1:] != key[:-1]))
        return rank

    rank = ranks(key)
    while 2 * length < depth:
        rank = ranks(rank[:n] * (n + 1) + rank[length : length + n])
        length *= 2
    step = depth - length
    last = ranks(rank[:n] * (n + 1) + rank[step : step + n])[:n]
    order = np.sort(last * n + np.arange(n)) % n
    first, second = rank[order], rank[order + step - 1]
    return order, np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))


class WaveletIndex:
    """An FM-index: ranks of symbols by a wavelet matrix of the transform.

    Each level holds one bit of every symbol, packed into 64-bit words with
    running counts.
    """

    def __init__(self, transform: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(transform.max(initial=0)).bit_length()))):
            ones = (transform >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            transform = np.concatenate([transform[~ones], transform[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end, less what is before its start."""
        starts = np.zeros_like(ends)
        for bit, words, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts, ends = (
                np.where(one, zeros + before, at - before)
                for at in (starts, ends)
                for before in [counts[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))]
            )
        return ends - starts


class RunLengthIndex:
    """A run-length index: ranks of symbols from the runs of the transform.

    Sorted by symbol and start, each run knows how many of its symbol precede it,
    so memory and search follow the number of runs, small for repetitive text.
    """

    def __init__(self, transform: np.ndarray):
        self.size = len(transform) + 1
        starts = np.flatnonzero(np.append(True, transform[1:] != transform[:-1]))
        heads, lengths = transform[starts].astype(np.int64), np.diff(np.append(starts, len(transform)))
        order = np.argsort(heads, kind="stable")
        self.keys = heads[order] * self.size + starts[order]
        self.lengths = lengths[order]
        before = np.cumsum(self.lengths) - self.lengths
        new = np.append(True, heads[order][1:] != heads[order][:-1])
        self.before = before - np.maximum.accumulate(np.where(new, before, 0))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        keys = symbols * self.size + ends
        run = np.searchsorted(self.keys, keys) - 1
        inside = (run >= 0) & (self.keys[run] // self.size == symbols)
        return np.where(inside, self.before[run] + np.minimum(self.lengths[run], keys - self.keys[run]), 0)


def with_common_windows(contents: list[bytes], window: int, kind: np.dtype) -> np.ndarray:
    """Which stretches have a window that occurs again, there or in another one.

    Windows are compared by part of a fingerprint, so a few stretches may be named
    without need, but none is missed.
    """
    symbols = np.frombuffer(b"".join(contents), kind)
    lengths = np.array([len(c) for c in contents]) // symbols.itemsize
    counts = lengths - window + 1
    owner = np.repeat(np.arange(len(contents)), counts)
    starts = np.arange(len(owner)) + owner * (window - 1)
    sums = prefix_sums(byte_values(symbols) if symbols.itemsize == 1 else symbols)
    prints = stretches(sums, starts, starts + window) >> np.uint64(len(owner).bit_length() + 1)
    order, prints = sorted_places(prints.astype(np.int64))
    again = np.flatnonzero(prints[1:] == prints[:-1])
    common = np.zeros(len(contents), dtype=bool)
    common[owner[order[again]]] = common[owner[order[again + 1]]] = True
    return common


def earliest_holders(
    index: Callable, contents: list[bytes], places: np.ndarray, window: int, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each stretch, the smallest place of a stretch holding it,
    one stretch after another, and the number of windows in each.

    ``contents`` are distinct stretches of at least a window, as arrays of
    ``kind``, in order of their ``places``; ``index`` builds the rank structure.
    """
    if not contents:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    lengths = np.array([len(c) for c in contents]) // np.dtype(kind).itemsize
    ends = np.cumsum(lengths + 1) - 1  # a code of its own, 0, follows each stretch
    inside = np.ones(ends[-1] + 1, dtype=bool)
    inside[ends] = False
    codes = np.zeros(len(inside), dtype=np.int64)
    symbols = np.frombuffer(b"".join(contents), kind)
    if symbols.itemsize == 1:
        number = np.cumsum(np.bincount(symbols, minlength=256) > 0)
        codes[inside], most = number[symbols], int(number[-1])
    else:
        alphabet, numbers = np.unique(symbols, return_inverse=True)
        codes[inside], most = numbers + 1, len(alphabet)

    order, heads = sorted_suffixes(codes, window)
    ranks = index(codes[order - 1])
    below = np.append(0, np.cumsum(np.bincount(codes, minlength=most + 1)))
    head = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    owner = np.repeat(places, lengths + 1)[order]

    # Pieces of up to ``window`` windows, all at once, from their last symbols backwards.
    # They are known to occur, so the lower end of their interval tells all; kept in
    # its order, they read the index from left to right.
    counts = lengths - window + 1
    pieces = -(-counts // window)
    stretch = np.repeat(np.arange(len(lengths)), pieces)
    behind = window * (np.arange(len(stretch)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    last, sizes = ends[stretch] - behind, np.minimum(lengths[stretch] - behind, 2 * window - 1)
    holders = np.zeros(len(codes), dtype=np.int64)
    alive, low = np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    for step in range(1, int(sizes.max()) + 1):
        longer = sizes[alive] >= step
        alive, low = alive[longer], low[longer]
        if step > window:  # forget the window's last symbol
            low = head[low]
        symbols = codes[last[alive] - step]
        near, _ = sorted_places(symbols * len(codes) + low)
        alive, low, symbols = alive[near], low[near], symbols[near]
        low = below[symbols] + ranks.rank(symbols, low)
        if step >= window:
            holders[last[alive] - step] = owner[low]
    return holders[np.repeat(ends - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts
