"""Vectorised fingerprints of bytes, words and windows over Arrow text columns.

A text column is processed in slices of a few megabytes.  Within a slice every
byte gets a running sum of ``code[byte] * base**position`` (modulo 2**64), so
the fingerprint of any stretch is one subtraction and one multiplication.  The
codes are random 64-bit numbers, which keeps different stretches apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once; a longer single text is handled whole.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[65:91] = BYTE_CODES[97:123]
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < n``, grown as needed."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            out = np.ones(size, np.uint64)
            have = 1
            while have < size:
                out[have:2 * have] = out[:have] * np.uint64(pow(base, have, 1 << 64))
                have *= 2
            made.append(out)
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values whose every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on runs of near numbers many times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``stretch`` reads the fingerprint of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Fingerprints of the stretches ``[start, end)``."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


class Texts:
    """A slice of texts as one byte buffer: ``data`` and the bounds of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def byte_codes(self, lower: bool = False) -> np.ndarray:
        return (_LOWER_CODES if lower else BYTE_CODES)[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the word count before each text.

        Words are runs of anything but space and the control characters
        tab to carriage return.
        """
        inside = np.zeros(len(self.data) + 2, np.int8)
        np.logical_not(_SPACES[self.data], out=inside[1:-1].view(bool))
        step = np.diff(inside)
        starts, ends = step == 1, step == -1
        # A text's end also ends its last word when the next text begins with one.
        cut = self.bounds[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        joined = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
        starts[joined] = ends[joined] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        return start, end, np.searchsorted(start, self.bounds)

    def word_codes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit fingerprint of each word; with ``lower``, A-Z count as a-z."""
        return scramble(stretch(running(self.byte_codes(lower)), start, end))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string or binary column in slices of about ``limit`` bytes; null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary())
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield Texts(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], at)
            at = to


def sliding_min(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimum of every ``width`` consecutive values.

    Also returns the minima over a shorter width, at most half of ``width``
    (rounded up), and that width.
    """
    have, short, reach = 1, values, 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
        if 2 * have <= width + 1:
            short, reach = values, have
    rest = width - have
    return (np.minimum(values[:-rest], values[rest:]) if rest else values), short, reach


def holds_twice(grams: np.ndarray, short: np.ndarray, reach: int, width: int,
                first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether a run of windows holds its smallest gram at two places or more.

    Only such a run can hold equal windows itself.  A smallest gram of a window
    is also the smallest of the ``reach`` grams on one side of it, which leaves
    few places to compare.
    """
    near = np.zeros(len(grams), bool)
    near[:len(short)] = grams[:len(short)] == short
    near[reach - 1:] |= grams[reach - 1:] == short
    place = np.flatnonzero(near)
    start = np.searchsorted(place, first)
    count = np.searchsorted(place, last + width - 1, "right") - start
    run = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + start[run]
    return np.bincount(run, grams[place[at]] == least[run], len(first)) > 1


class Runs:
    """Neighbouring windows of each text, grouped by the smallest gram that they hold.

    ``codes`` are the fingerprints of the tokens, ``bounds`` the texts' limits
    in tokens.  Equal windows hold the same smallest gram (by scrambled
    fingerprint) wherever they stand, so only runs with the same gram can share
    a window, and there is about one run for every ``(window - gram) / 2``
    tokens instead of a window for each token.

    ``text``, ``first`` and ``last`` give each run's text and its first and last
    window start within that text; ``gram`` and ``whole`` are the fingerprints
    of the smallest gram and of all that the run's windows cover; ``twice``
    (only when asked for) tells whether the gram occurs more than once there.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, window: int, gram: int, twice: bool = False):
        n = len(codes) - window + 1
        if n <= 0:
            self.text = self.first = self.last = np.zeros(0, np.int64)
            self.gram = self.whole = np.zeros(0, np.uint64)
            self.twice = np.zeros(0, bool)
            return
        sums = running(codes)
        grams = scramble(stretch(sums, slice(0, len(codes) - gram + 1), slice(gram, None)))
        width = window - gram + 1
        least, short, reach = sliding_min(grams, width)
        text = np.flatnonzero(np.diff(bounds) >= window)
        new = np.ones(n, bool)
        np.not_equal(least[1:], least[:-1], out=new[1:])
        new[bounds[:-1][text]] = True
        # The last whole window of a text ends a run; windows across two texts are dropped below.
        after = bounds[1:][text] - window + 1
        new[after[after < n]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        owner = np.searchsorted(bounds, first, "right") - 1
        whole = first <= bounds[owner + 1] - window
        first, last, owner = first[whole], last[whole], owner[whole]
        self.gram = least[first]
        self.whole = scramble(stretch(sums, first, last + window))
        if twice:
            self.twice = holds_twice(grams, short, reach, width, first, last, self.gram)
        self.text, self.first, self.last = owner, first - bounds[owner], last - bounds[owner]
