"""Hashes of words and of five-word shingles, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PIECE = 1 << 20
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the lower-case text, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        if end < len(data):  # cut at white space, or take the rest if there is none
            gap = np.flatnonzero(_SPACE[data[end:]][: _PIECE])
            end = end + int(gap[0]) if len(gap) else len(data)
        found.append(_piece_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    terms = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place % len(_POWERS)] * inside
    return _mix(np.add.reduceat(terms, starts))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, repeats included.

    A text of one to four words has one shingle of all its words; a text without
    words has none.
    """
    return word_runs(word_hashes(text or ""))


def word_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, or of all words if there are fewer."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return _mix(total)


def words_in_place(one: np.ndarray, other: np.ndarray) -> int:
    """Number of words of ``one`` that ``other`` has too, both given as word hashes.

    Words count in runs of five that both texts have, wherever these stand, and
    between such runs if they keep their distance from the run before or after.
    """
    runs, found = word_runs(one), word_runs(other)
    if not len(runs) or not len(found):
        return 0
    order = np.argsort(found, kind="stable")
    place = order[np.minimum(np.searchsorted(found, runs, sorter=order), len(found) - 1)]
    starts = np.flatnonzero(found[place] == runs)
    if not len(starts):
        return 0
    shift = place[starts] - starts
    at = np.arange(len(one))
    after = np.searchsorted(starts, at, side="right")
    same = np.zeros(len(one), dtype=bool)
    for near in (np.maximum(after - 1, 0), np.minimum(after, len(starts) - 1)):
        to = at + shift[near]
        same |= (to >= 0) & (to < len(other)) & (other[to.clip(0, len(other) - 1)] == one)
    return int(same.sum())
