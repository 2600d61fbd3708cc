"""Hashes of the words of one text, computed for the whole text at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SEED = 20240229
_random = np.random.default_rng(SEED)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
GRAM_BASE = np.uint64(0xBF58476D1CE4E5B9)

# Bytes between words: space and the five control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# As above, with every ASCII character that is neither a letter nor a digit.
NOT_WORD_CHARACTERS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

_powers = np.ones(1, np.uint64)


def _powers_to(count: int) -> np.ndarray:
    global _powers
    if len(_powers) < count:
        steps = np.full(max(count, 64), WORD_BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def word_hashes(data: bytes, breaks: np.ndarray = SPACES) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 ``data``; ``breaks`` marks the bytes between words."""
    codes = np.frombuffer(data, np.uint8)
    inside = ~breaks[codes]
    first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(first):
        return np.empty(0, np.uint64)
    body = codes[inside]
    before = np.concatenate(([0], np.cumsum(inside)))[first]
    lengths = np.diff(np.append(before, len(body)))
    place = np.arange(len(body)) - np.repeat(before, lengths)
    hashes = np.add.reduceat(BYTE_CODES[body] * _powers_to(int(lengths.max()))[place], before)
    return mixed(hashes ^ lengths.astype(np.uint64))


def count_words(data: bytes) -> int:
    return len(data.split())


def in_steps(texts: Iterable, size: int = 500_000) -> Iterator[list]:
    """Successive texts of about ``size`` characters or bytes together, the last of which may be longer."""
    some, held = [], 0
    for text in texts:
        some.append(text)
        held += len(text)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``size`` successive words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    rolled = np.zeros(count, np.uint64)
    for offset in range(size):
        rolled = rolled * GRAM_BASE + words[offset:offset + count]
    return mixed(rolled)


class Codes(dict):
    """Numbers words in the order they are first met; ``new`` lists those not yet dealt with."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code
