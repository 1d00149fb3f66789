"""Hashes of words and of word windows, shared by the operators that compare passages.

Words are the runs between ASCII white space (space and the five control characters from tab to
carriage return), taken from the UTF-8 bytes of a text. All hashes are 64-bit and the same on
every machine; two different runs share one about once in 2**60 comparisons.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xFF51AFD7ED558CCD)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < count:
        steps = np.full(max(2 * count, 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


BYTE_VALUES = _mixed(_mixed(_powers_of(BASE, 257)[1:].copy()))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of the words of a text."""
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span; equal spans have equal hashes wherever they lie."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * _powers_of(BASE, len(text)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(text) + 1)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of the text, in order."""
    return span_hashes(text, *word_spans(text))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes.

    Equal runs have equal hashes wherever they start. The result is empty for shorter texts.
    """
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers_of(BASE, len(words)), out=sums[1:])
    return (sums[width:] - sums[:count]) * _powers_of(INVERSE, count)


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Marks which of ``count`` words lie in a window of ``width`` words that begins at one of ``starts``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])
