"""Hashes of the words of a text and of runs of words, computed with array operations."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

#: Longer spans are hashed one by one: sums modulo a power of two can be equal for long spans of few letters.
SUMMED = 64
_BASE, _STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFF51AFD7ED558CCD)


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it part of a word, and its lower-case form."""
    chars = [chr(i) for i in range(0x110000)]
    word = np.fromiter((c.isalnum() or c == "_" for c in chars), bool, len(chars))
    lower = np.fromiter((ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars), np.uint64, len(chars))
    return word, lower


@functools.cache
def _white_space() -> np.ndarray:
    """For each code point: does ``str.split`` part words there."""
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2 ** 64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
                 for b in (_BASE, inverse))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def span_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the values in each span; equal spans have equal hashes wherever they lie."""
    powers, inverses = _powers(1 << max(16, len(values).bit_length()))
    sums = np.concatenate([[np.uint64(0)], ((values + np.uint64(1)) * powers[:len(values)]).cumsum(dtype=np.uint64)])
    hashes = mixed((sums[stop] - sums[start]) * inverses[start])
    for i in np.flatnonzero(stop - start > SUMMED).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(values[start[i]:stop[i]].tobytes())
    return hashes


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word (letters, digits, underscores), ignoring letter case."""
    codes = code_points(text)
    word, lower = _letters()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word[codes], [False]]).view(np.int8)))
    return span_hashes(lower[codes], edges[::2], edges[1::2])


def spaced_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and 64-bit hash of each word between white space, ignoring letter case."""
    codes = code_points(text)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _white_space()[codes], [True]]).view(np.int8)))
    return edges[::2], edges[1::2], span_hashes(_letters()[1][codes], edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash of the words at ``offsets`` from each position at which all of them exist."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for o in offsets:
        h = h * _STEP + words[o:o + n]
    return mixed(h)


def shingles(text: str, width: int = 5) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted; a shorter text is one run, no words none."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, tuple(range(min(width, len(words))))) if len(words) else words)
