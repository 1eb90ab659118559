"""Find stretches of words that repeat with a fixed period, and cut them to one period.

For each power of two, every run of that many words gets a name, made of the names of its
two halves; equal runs have equal names. From each place, the next occurrences of its name
within twice the length propose periods. Occurrences that close to each other form a few
arithmetic progressions, so only the ends of progressions are proposed, never all of their
members. Proposals are extended as far as the period holds, by comparing names again, and
those that extend to the same stretch are one run, with the smallest period.

Texts of a batch are named together, which costs a handful of array operations per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import unpacked

LEAST_WORDS = 12
#: Words whose names a task holds at once; a longer text is a batch of its own.
BATCH_WORDS = 200_000
#: Periods below this length are proposed by runs of this length.
FIRST = 4
_NONE = -1


def coded(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word, equal only for equal words of one text, and the place behind each text.

    A gap that equals nothing follows every text.
    """
    codes, last, out = {}, 0, []
    for words in texts:
        codes.clear()
        out += [codes.setdefault(w, last + len(codes)) for w in words]
        last += len(codes)
        out.append(last)
        last += 1
    return np.array(out, np.int64), np.cumsum([len(w) + 1 for w in texts])


def longer(names: np.ndarray, length: int) -> np.ndarray:
    """Names of runs of twice the ``length``; runs that occur once have none."""
    out = np.full(len(names), _NONE, np.int64)
    left, right = names[:-length], names[length:]
    both = np.flatnonzero((left != _NONE) & (right != _NONE))
    if len(both):
        _, name, count = np.unique(left[both] * (names.max() + 1) + right[both], return_inverse=True, return_counts=True)
        out[both] = np.where(count[name] > 1, name, _NONE)
    return out


def proposals(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods from ``length`` to twice that, from the next occurrences of each name."""
    at = np.flatnonzero(names != _NONE)
    at = at[np.argsort(names[at], kind="stable")]
    n = len(at)
    if n < 2:
        return at[:0], at[:0]
    same = names[at[1:]] == names[at[:-1]]
    gap = np.append(np.where(same, np.diff(at), 0), 0)  # to the next occurrence, 0 behind the last
    shortest = length if length > FIRST else 1
    # Where the progression that begins at each place ends: its gap changes there.
    change = np.flatnonzero(np.append(gap[1:] != gap[:-1], True))
    end = np.where(gap > 0, change[np.searchsorted(change, np.arange(n))] + 1, np.arange(n))
    start, here = np.arange(n), np.arange(n)
    places, periods = [], []
    while len(start):
        for to in (np.where(gap[here] > 0, here + 1, here), end[here]):
            period = np.where(to != here, at[to] - at[start], 0)
            near = (period >= shortest) & (period < 2 * length)
            places.append(at[start[near]])
            periods.append(period[near])
        ahead = (end[here] != here) & (at[end[here]] - at[start] < 2 * length)
        start, here = start[ahead], end[here[ahead]]
    places, periods = np.concatenate(places), np.concatenate(periods)
    # Runs of names that touch and have one period belong together; the first place will do.
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    fresh = np.append(True, (periods[1:] != periods[:-1]) | (places[1:] > places[:-1] + length))[:len(places)]
    return places[fresh], periods[fresh]


def periodic_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, sorted.

    A run repeats at least once in full, has ``least`` words or more (8 at least), and
    can't be extended to either side.
    """
    levels, found = [codes], []
    while (levels[-1] != _NONE).any() and 1 << (len(levels) - 1) < len(codes):
        length = 1 << (len(levels) - 1)
        if length >= FIRST:
            found.append(proposals(levels[-1], length))
        levels.append(longer(levels[-1], length))
    if not found:
        return codes[:0], codes[:0], codes[:0]
    start, period = (np.concatenate(c) for c in zip(*found))
    stop = start.copy()
    for k in range(len(levels) - 1, -1, -1):
        names, length = levels[k], 1 << k
        ends = np.flatnonzero(stop + period + length <= len(codes))
        name = names[stop[ends]]
        stop[ends[(name != _NONE) & (name == names[stop[ends] + period[ends]])]] += length
        begins = np.flatnonzero(start >= length)
        name = names[start[begins] - length]
        start[begins[(name != _NONE) & (name == names[start[begins] - length + period[begins]])]] -= length
    length = stop + period - start
    long = length >= np.maximum(least, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repeated_words(start: np.ndarray, length: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """For each word: does a run contain it after the run's first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return edges[:-1].cumsum() > 0


def batched(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, between ASCII white space, in batches of bounded length."""
    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if held and size + len(words) > BATCH_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and with ``collapsed``, the text in which each run is cut to its first period.

    Words lie between ASCII white space and are compared as they are. ``runs`` has the
    number of the first word, the length in words and the smallest period of every run, by
    start and period. The kept words are joined by one space. Null and empty texts have no
    runs and collapse to an empty text. Rows are judged one by one, so repeated rows and
    missing ids don't matter; other columns pass through, and columns named ``runs``,
    ``collapsed`` and ``n_words`` are replaced.
    """
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string, n_words long")
    def cut(column: pa.Array) -> pa.Array:
        found, kept, sizes = [], [], []
        for texts in batched(column.cast(pa.binary()).to_pylist()):
            codes, behind = coded(texts)
            start, length, period = periodic_runs(codes, least)
            bounds = np.searchsorted(start, np.concatenate([[0], behind])).tolist()
            for words, end, a, b in zip(texts, behind.tolist(), bounds, bounds[1:]):
                sizes.append(len(words))
                runs = (start[a:b] - (end - len(words) - 1), length[a:b], period[a:b])
                if a < b:
                    repeated = repeated_words(*runs, len(words)).tolist()
                    words = [w for w, r in zip(words, repeated) if not r]
                found.append([dict(zip(("start", "length", "period"), run)) for run in zip(*(r.tolist() for r in runs))])
                kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(found, _RUNS), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64())],
            ["runs", "collapsed", "n_words"])

    added = ("runs", "collapsed", "n_words")
    done = docs.select(F.struct("*").alias("row"), cut(F.col("text")).alias("cut"))
    return unpacked(done, [c for c in docs.columns if c not in added], **{c: F.col(f"cut.{c}") for c in added})
