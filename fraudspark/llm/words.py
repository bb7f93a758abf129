"""Words of many texts at once, as arrays of places and hashes.

Texts are joined into one byte array and cut with array operations, so a task
handles hundreds of megabytes without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.default_rng(20_240_229)
_BYTE_CODES = _RNG.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, size: int) -> None:
        while len(self.up) < size:
            n = len(self.up)
            self.up = np.concatenate(
                [self.up, self.up * np.uint64(pow(self._base, n, 1 << 64))])
            self.down = np.concatenate(
                [self.down, self.down * np.uint64(pow(self._inverse, n, 1 << 64))])


_POWERS = _Powers(_BASE)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all of it."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``codes`` that depends only on what it holds."""
    _POWERS.grow(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWERS.up[:len(codes)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


class Words:
    """The words of ``texts``: runs of other bytes than ASCII white space.

    ``data`` holds all words with one space after each; word ``i`` lies at
    ``starts[i]:ends[i]``; text ``t`` has the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        space = _SPACE[joined]
        # Of each run of white space, keep the first, as a space.
        after_word = np.zeros(len(joined), bool)
        after_word[1:] = space[1:] & ~space[:-1]
        kept = ~space | after_word
        self.data = np.where(space, np.uint8(0x20), joined)[kept]
        self.ends = np.flatnonzero(self.data == 0x20)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[:len(self.ends)]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        words_before = np.concatenate([[0], np.cumsum(after_word)])
        self.first = np.concatenate([[0], words_before[text_ends]]).astype(np.int64)
        self.bytes = self.data.tobytes()

    def text(self, start: int, end: int) -> bytes:
        """Words ``start:end``, joined by single spaces."""
        return self.bytes[self.starts[start]:self.ends[end - 1]] if end > start else b""

    def hashes(self) -> np.ndarray:
        return _range_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def in_text(self, size: int) -> np.ndarray:
        """Whether a run of ``size`` words that starts here ends in the same text."""
        counts = np.diff(self.first)
        left = np.repeat(self.first[1:], counts) - np.arange(self.first[-1])
        return left >= size


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; the last places have none and get 0."""
    found = np.zeros(len(hashes), np.uint64)
    if len(hashes) >= size:
        starts = np.arange(len(hashes) - size + 1)
        found[:len(starts)] = _range_hashes(hashes, starts, starts + size)
    return found


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours; fewer at the end."""
    least, covered = values.copy(), 1
    while covered < size:
        step = min(covered, size - covered)
        least[:-step] = np.minimum(least[:-step], least[step:]) if step < len(least) \
            else least[:-step]
        covered += step
    return least


def in_portions(texts: Iterable[bytes], most_bytes: int = 1 << 20) -> Iterator[tuple[int, list]]:
    """Consecutive texts of about ``most_bytes`` together, with the place of the first."""
    portion: list[bytes] = []
    first = held = 0
    for i, text in enumerate(texts):
        portion.append(text)
        held += len(text)
        if held >= most_bytes:
            yield first, portion
            portion, first, held = [], i + 1, 0
    if portion:
        yield first, portion
