"""Suffix arrays by induced sorting, a bucket at a time with numpy.

Suffixes are ordered by as many bytes as the caller asks for at least, which is what a search for
repeated strings of up to that length needs.
"""

from __future__ import annotations

import numpy as np

from ledgerwatch.llm.words import mix


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the last suffix is)."""
    change = np.flatnonzero(text[1:] != text[:-1])
    up = np.append(text[change] < text[change + 1], True)
    return np.repeat(up, np.diff(np.concatenate([[-1], change, [len(text) - 1]])))


class _Buckets:
    """Suffixes by first byte, each bucket a list of pieces in the order in which they were induced."""

    def __init__(self):
        self.pieces: list[list[np.ndarray]] = [[] for _ in range(256)]

    def add(self, suffixes: np.ndarray, text: np.ndarray) -> None:
        if len(suffixes):
            first = text[suffixes]
            order = np.argsort(first, kind="stable")
            suffixes, first = suffixes[order], first[order]
            cut = np.concatenate([[0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]])
            for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
                self.pieces[first[a]].append(suffixes[a:b])

    def all(self, c: int) -> np.ndarray:
        return self.since(c, 0)

    def since(self, c: int, done: int) -> np.ndarray:
        """What came into bucket ``c`` after its first ``done`` pieces."""
        new = self.pieces[c][done:]
        return new[0] if len(new) == 1 else np.concatenate(new) if new else np.zeros(0, np.int32)


def _induce(text: np.ndarray, smaller: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``marked``) in order."""
    def scan(known: _Buckets, kind: bool, buckets: range) -> _Buckets:
        """Suffixes of one kind, from those of the other: each puts the suffix before it into its bucket."""
        out = _Buckets()

        def before(suffixes: np.ndarray) -> None:
            previous = suffixes[suffixes > 0] - 1
            out.add(previous[smaller[previous] == kind], text)

        for c in buckets:
            done = 0
            while done < len(out.pieces[c]):
                new, done = out.since(c, done), len(out.pieces[c])
                before(new)
            before(known.all(c))
        return out

    seeds = _Buckets()
    seeds.add(marked, text)
    larger = scan(seeds, False, range(256))
    turned = _Buckets()
    turned.pieces = [[larger.all(c)[::-1]] for c in range(256)]
    # The last suffix has none after it to be induced from; it is the smallest of all.
    turned.pieces[text[-1]].append(np.array([len(text)], marked.dtype))
    small = scan(turned, True, range(255, -1, -1))
    return np.concatenate([x for c in range(256) for x in (larger.all(c), small.all(c)[::-1])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte string that ends with its only smallest byte or a separator.

    Suffixes are classified, the substrings between leftmost smaller suffixes sorted by induction and
    named; names are paired up until they span ``depth`` bytes, and the whole array is induced from them.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    is_marked = np.append(False, smaller[1:] & ~smaller[:-1])
    marked = np.flatnonzero(is_marked).astype(np.int32 if len(text) < 1 << 31 else np.int64)
    if not len(marked):
        return _induce(text, smaller, marked)
    rough = _induce(text, smaller, marked)
    rough = rough[rough < len(text)]
    order = rough[is_marked[rough]]
    # Equal substrings get equal names; their hashes tell.
    value = mix(text.astype(np.uint64) + np.uint64(1))
    powers = np.cumprod(np.full(len(text), 0x9E3779B97F4A7C15, np.uint64))
    inverse = np.cumprod(np.full(len(text), pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    total = np.append(np.uint64(0), np.cumsum(value * powers))
    end = np.minimum(np.append(marked[1:], len(text) - 1) + 1, len(text))
    place = (np.cumsum(is_marked, dtype=marked.dtype) - 1)[order]
    spans = end[place] - order
    hashes = (total[end[place]] - total[order]) * inverse[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (spans[1:] != spans[:-1]))
    name = np.empty(len(marked), np.int64)
    name[place] = np.cumsum(new)
    # A name spans two bytes at least.
    step = 1
    while 2 * step < depth and name.max() < len(name):
        pair = name * (len(name) + 1) + np.append(name[step:], np.zeros(min(step, len(name)), np.int64))[:len(name)]
        name = np.unique(pair, return_inverse=True)[1] + 1
        step *= 2
    return _induce(text, smaller, marked[np.argsort(name, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """By text position: bytes that its suffix shares with the one before it in ``order``, up to ``most``."""
    out = np.zeros(len(text), np.int64)
    if len(order) < 2:
        return out
    # Eight bytes from every position on, the first one lowest, are compared at once.
    padded = np.append(text, np.zeros(most + 8, text.dtype)).astype(np.uint64)
    words = padded[:-7].copy()
    for j in range(1, 8):
        words |= padded[j:len(words) + j] << np.uint64(8 * j)
    a, b = order[:-1], order[1:]
    alive, shared = np.arange(len(a)), np.zeros(len(a), np.int64)
    for j in range(0, most, 8):
        apart = words[a[alive] + j] ^ words[b[alive] + j]
        lowest = apart & (~apart + np.uint64(1))
        shared[alive] = j + np.where(apart == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        alive = alive[apart == 0]
    out[b] = np.minimum(np.minimum(shared, most), len(text) - np.maximum(a, b))
    return out
