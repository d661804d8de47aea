"""Hash the words of many texts at once with array operations.

A text becomes an array of code points. One running polynomial sum over it
gives the hash of any stretch of characters by a subtraction, so whole words,
word beginnings and character n-grams all come from the same sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters hashed in one go; longer texts are cut at white space.
BLOCK_CHARS = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = re.compile(r"[\x20\x09-\x0D]")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n + 1, _BASE, dtype=np.uint64)
    down = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: is it a letter, and its lower-case form."""
    points = range(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    lower = np.arange(len(points), dtype=np.uint32)
    for i in np.flatnonzero(letter):
        low = chr(i).lower()
        if len(low) == 1:
            lower[i] = ord(low)
    return letter, lower


class CharacterSums:
    """Running hash sums over code points, from which any stretch is hashed."""

    def __init__(self, points: np.ndarray):
        values = mix(points.astype(np.uint64) + np.uint64(1))
        up, self._down = _powers(max(BLOCK_CHARS * 2, 1 << int(len(values)).bit_length()))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])))

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the characters from starts to ends."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class WordBlock(CharacterSums):
    """The words of one block of texts: where each starts and ends, and whose it is."""

    def __init__(self, parts: list[tuple[int, str]], letters_only: bool):
        joined = "\n".join(p for _, p in parts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        if letters_only:
            letter, lower = _letters()
            inside, points = letter[points], lower[points]
        else:
            inside = ~((points == 32) | ((points >= 9) & (points <= 13)))
            points = np.where((points >= 65) & (points <= 90), points + 32, points).astype(np.uint32)
        edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        lengths = np.array([len(p) + 1 for _, p in parts], dtype=np.int64)
        owners = np.array([i for i, _ in parts], dtype=np.int64)
        self.owner = owners[np.searchsorted(np.cumsum(lengths), self.starts, side="right")]
        super().__init__(points)

    def words(self) -> np.ndarray:
        return self.stretch(self.starts, self.ends)

    def beginnings(self, n: int) -> np.ndarray:
        """Hashes of the first n characters of each word (all, if it is shorter)."""
        return self.stretch(self.starts, np.minimum(self.starts + n, self.ends))


def word_blocks(texts: list[str | None], letters_only: bool = False) -> Iterator[WordBlock]:
    """Blocks of about BLOCK_CHARS characters that together hold every word of the texts.

    Words are runs without ASCII white space and A-Z is lower-cased; with
    ``letters_only`` they are runs of letters of any script, all lower-cased.
    """
    parts: list[tuple[int, str]] = []
    size = 0
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            end = len(text)
            if end - at > BLOCK_CHARS:
                cut = _SPACE.search(text, at + BLOCK_CHARS)
                end = cut.start() if cut else end
            parts.append((i, text[at:end]))
            size += end - at
            at = end
            if size >= BLOCK_CHARS:
                yield WordBlock(parts, letters_only)
                parts, size = [], 0
    if parts:
        yield WordBlock(parts, letters_only)


def words_by_text(texts: list[str | None], letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes in order, and the bounds of each text's words in them."""
    found = [(b.words(), b.owner) for b in word_blocks(texts, letters_only)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes = np.concatenate([h for h, _ in found])
    owner = np.concatenate([o for _, o in found])
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of n consecutive words; fewer words make one shingle, none make none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    k = min(n, len(words))
    total = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        total = mix(total + words[i : i + len(total)] + np.uint64(i + 1 + 100 * (k < n)))
    return np.unique(total)
