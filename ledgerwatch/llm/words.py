"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow batches with numpy.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.  A text's shingles are
its runs of ``k`` words; a text with fewer words has its whole word sequence as one shingle, and a
text without words has none.  Equal words and shingles get equal hashes; different ones collide
with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
"""Bytes hashed at once: bounds the memory of the temporary arrays, whatever the length of a text."""

SPACE = np.zeros(256, dtype=bool)
"""Bytes between words."""
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NO_LETTER = np.ones(256, dtype=bool)
"""Bytes between runs of letters and digits (every byte of a multi-byte character counts as a letter)."""
NO_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
"""Values of the bytes in hashes that tell upper from lower case."""
_BYTE_VALUE = EXACT.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for ``i`` in ``0 .. n-1`` modulo 2**64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * PIECE_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the bounds of each row (null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most`` bytes (a longer text stands alone)."""
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield batch.slice(first, after - first)
        first = after


def word_bounds(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last one; words end where their text ends."""
    inside = ~gap[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    start[edges] = inside[edges]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    end[edges - 1] = inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _pieces(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that cut no word."""
    first, n = 0, len(data)
    while first < n:
        last = min(first + PIECE_BYTES, n)
        while last < n and not gap[data[last]] and bounds[np.searchsorted(bounds, last)] != last:
            nxt = np.flatnonzero(gap[data[last:last + PIECE_BYTES]])
            edge = int(bounds[np.searchsorted(bounds, last)])
            last = min(edge, last + (int(nxt[0]) if len(nxt) else PIECE_BYTES), n)
        yield first, last
        first = last


def located_words(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = SPACE,
                  values: np.ndarray = _BYTE_VALUE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and length in bytes of every word (a run of bytes outside ``gap``)."""
    hashes, starts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in _pieces(data, bounds, gap):
        piece = data[first:last]
        cuts = bounds[np.searchsorted(bounds, first):np.searchsorted(bounds, last, side="right")] - first
        s, e = word_bounds(piece, cuts, gap)
        if not len(s):
            continue
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * _powers(_PRIME, len(piece)), out=total[1:])
        hashes.append(mix((total[e] - total[s]) * _powers(_PRIME_INVERSE, len(piece))[s] + (e - s).astype(np.uint64)))
        starts.append(s + first)
        lengths.append(e - s)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(lengths)


def word_starts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``n`` bytes of words longer than that, and the places of those words in ``starts``."""
    longer = np.flatnonzero(lengths > n)
    value = np.full(len(longer), n, np.uint64)
    for j in range(n):
        value = value * _PRIME + _BYTE_VALUE[data[starts[longer] + j]]
    return mix(value), longer


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the bounds of each text's words in that array."""
    hashes, starts, _ = located_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words inside a text (repeats kept), and the bounds of each text's runs."""
    counts = np.diff(bounds)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(out_bounds[-1], np.uint64)
    if len(words) >= k:
        n = len(words) - k + 1
        value = words[:n] * np.uint64(3)
        for j in range(1, k):
            value = mix(value) + words[j:j + n]
        long = np.flatnonzero(counts >= k)
        if len(long):
            ends = np.cumsum(runs[long])
            step = np.arange(ends[-1]) - np.repeat(ends - runs[long], runs[long])
            take = step + np.repeat(bounds[:-1][long], runs[long])
            out[step + np.repeat(out_bounds[:-1][long], runs[long])] = mix(value[take])
    for length in range(1, k):
        short = np.flatnonzero(counts == length)
        if len(short):
            value = words[bounds[:-1][short]] * np.uint64(3)
            for j in range(1, length):
                value = mix(value) + words[bounds[:-1][short] + j]
            out[out_bounds[:-1][short]] = mix(value ^ np.uint64(length))
    return out, out_bounds


def shingle_sets(column: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(*text_bytes(column))
    hashes, bounds = shingle_hashes(words, bounds, k)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end (case counts here)."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_PRIME, len(data)), out=total[1:])
    turned = (total[ends] - total[starts]) * _powers(_PRIME_INVERSE, len(data) + 1)[starts]
    return mix(turned + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from every position on (case counts here)."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_PRIME, len(data)), out=total[1:])
    return mix((total[n:] - total[:-n]) * _powers(_PRIME_INVERSE, len(data))[:len(data) - n + 1])
