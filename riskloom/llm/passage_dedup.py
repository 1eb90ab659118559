"""Remove passages that repeat earlier text.

Texts are cut into units: a line, or a clause within one. Normalised units are hashed, one
aggregation over the corpus finds the earliest document of each digest, and units that an
earlier text has are repeats. A passage is a stretch of repeated text that is long enough.

A unit of 25 words or more may hold a passage that was pasted into it. There, runs of 13
words are hashed as well; of every 13 neighbouring runs the one with the smallest hash is
an anchor. The choice depends on nothing but these words, so both copies of a passage have
the same anchors. The hashes of the words around an anchor travel with it and show where
the passage begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.repeats import without
from riskloom.llm.rows import KEY, keyed, texts, unpacked
from riskloom.llm.words import code_points, run_hashes, span_hashes, spaced_words

MIN_WORDS = 25
#: Fewer words of a unit recur by chance, so a passage neither begins nor ends with them.
CHANCE = 3
RUN = 13
AROUND = RUN - 1
LONG = 2 * RUN - 1
#: Bytes that travel of each neighbour's hash: chance matches stay below one in 10 ** 14.
KEPT = 6
_OFFSETS = np.concatenate([np.arange(-AROUND, 0), np.arange(RUN, RUN + AROUND)])
_ENDS = np.zeros(0x110000, bool)
_ENDS[code_points(".!?,;:")] = True


def unit_edges(text: str, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The first word of each unit, then the number of words. A unit ends with its line or at punctuation."""
    codes = code_points(text)
    ends = _ENDS[codes[stops - 1]]
    ends[np.searchsorted(starts, np.flatnonzero(codes == ord("\n"))) - 1] = True
    ends[-1:] = True
    return np.append(0, np.flatnonzero(ends) + 1)


def anchors(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the chosen runs within long units."""
    sizes = np.diff(edges)
    if not (sizes >= LONG).any():
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(words, tuple(range(RUN)))
    least = np.lib.stride_tricks.sliding_window_view(hashes, RUN).argmin(1)
    at = np.arange(len(least)) + least
    at = at[np.append(True, at[1:] > at[:-1])]
    unit = np.repeat(np.arange(len(sizes)), sizes)
    at = at[(sizes[unit[at]] >= LONG) & (unit[at] == unit[at + RUN - 1])]
    return at, hashes[at]


def neighbours(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The last bytes of the hashes of the words before and behind each anchor; 0 outside the text."""
    return np.pad(words & np.uint64(2 ** (8 * KEPT) - 1), AROUND)[at[:, None] + _OFFSETS + AROUND]


def shortened(hashes: np.ndarray) -> np.ndarray:
    """The bytes of neighbours' hashes that travel."""
    return hashes.astype("<u8").view(np.uint8).reshape(*hashes.shape, 8)[:, :, :KEPT]


def restored(held: np.ndarray) -> np.ndarray:
    """The neighbours' hashes, from one row of bytes per anchor."""
    wide = np.zeros((len(held), len(_OFFSETS), 8), np.uint8)
    wide[:, :, :KEPT] = held.reshape(-1, len(_OFFSETS), KEPT)
    return wide.view("<u8")[:, :, 0]


def reach(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words agree without a gap before and behind each anchor."""
    return (np.logical_and.accumulate(same[:, AROUND - 1::-1], 1).sum(1),
            np.logical_and.accumulate(same[:, AROUND:], 1).sum(1))


def repeats_of_own(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occurred before, and where first."""
    if len(set(hashes.tolist())) == len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    again = np.flatnonzero(first[which] < np.arange(len(hashes)))
    return again, first[which][again]


def passages(text: str, earlier: list[bytes], min_words: int) -> list[tuple[int, int]]:
    """Start and end of each passage, given the units and anchors that earlier documents have."""
    starts, stops, words = spaced_words(text)
    if len(words) < min_words:
        return []
    edges = unit_edges(text, starts, stops)
    cover = np.zeros(len(words) + 1, np.int64)

    def repeat(first: np.ndarray, end: np.ndarray) -> None:
        if len(end):
            np.add.at(cover, np.minimum(first, end), 1)
            np.add.at(cover, end, -1)

    units = np.frombuffer(b"".join(e for e in earlier if len(e) == 8), "<i4").reshape(-1, 2).astype(np.int64)
    repeat(units[:, 0], units[:, 1])
    again, _ = repeats_of_own(span_hashes(words, edges[:-1], edges[1:]))
    repeat(edges[again], edges[again + 1])

    found = np.frombuffer(b"".join(e for e in earlier if len(e) > 8), np.uint8).reshape(-1, 8 + KEPT * len(_OFFSETS))
    at, around = found[:, :4].copy().view("<i4")[:, 0].astype(np.int64), restored(found[:, 8:])
    if len(at):
        before, behind = reach((neighbours(words, at) == around) & (around > 0))
        repeat(at - before, at + RUN + behind)
    at, hashes = anchors(words, edges)
    again, origin = repeats_of_own(hashes)
    if len(again):
        own = neighbours(words, at[again])
        before, behind = reach((own == neighbours(words, at[origin])) & (own > 0))
        repeat(np.maximum(at[again] - before, at[origin] + RUN + behind), at[again] + RUN + behind)

    if not cover.any():
        return []
    out = []
    turns = np.flatnonzero(np.diff(np.concatenate([[False], cover[:-1].cumsum() > 0, [False]]).view(np.int8))).tolist()
    for a, b in zip(turns[::2], turns[1::2]):
        while b - a >= min_words and (after := int(edges[np.searchsorted(edges, a, "right")])) - a < CHANCE:
            a = after
        while b - a >= min_words and b - (before := int(edges[np.searchsorted(edges, b) - 1])) < CHANCE:
            b = before
        if b - a >= min_words:
            out.append((int(starts[a]), int(starts[b]) if b < len(words) else len(text)))
    return out


def earlier_text(docs: DataFrame) -> DataFrame:
    """``key``, ``text_hash``, ``earlier``: units and anchors that a document with a smaller key has too.

    Each is its first word and end as four bytes each; the hashes of the words around an anchor follow.
    """
    def find(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        def packed(rows: list) -> pa.RecordBatch:
            sizes = [len(r[2]) for r in rows]
            keys = [pa.array(np.repeat(np.array([r[i] for r in rows], np.int64), sizes)) for i in (0, 1)]
            return pa.record_batch([*keys, pa.array(np.concatenate([r[2] for r in rows]).view(np.int64)),
                                    pa.concat_arrays([r[3] for r in rows])], ["key", "text_hash", "digest", "held"])

        def binary(values: np.ndarray) -> pa.Array:
            width = values.nbytes // len(values)
            return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())

        rows, held = [], 0
        for batch in batches:
            for key, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                starts, stops, words = spaced_words(text)
                if not len(words):
                    continue
                edges = unit_edges(text, starts, stops)
                spans = np.stack([edges[:-1], edges[1:]], 1).astype("<i4")
                rows.append((key, text_hash, span_hashes(words, edges[:-1], edges[1:]),
                             pa.nulls(len(spans), pa.binary()) if first else binary(spans)))
                at, hashes = anchors(words, edges)
                for i in range(0, len(at), 10_000):
                    part = at[i:i + 10_000]
                    rows.append((key, text_hash, hashes[i:i + 10_000], binary(
                        shortened(neighbours(words, part)) if first else np.stack([part, part + RUN], 1).astype("<i4"))))
                held += len(spans) + 10 * len(at)
                if held > 100_000:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    schema = "key long, text_hash long, digest long, held binary"
    origin = (texts(docs).mapInArrow(lambda b: find(b, True), schema).groupBy("digest")
              .agg(F.min(F.struct("key", "held")).alias("first"), F.max("key").alias("last")).where("first.key < last")
              .select("digest", F.col("first.key").alias("first_key"), F.coalesce("first.held", F.lit(b"")).alias("around")))
    return (texts(docs).mapInArrow(lambda b: find(b, False), schema).join(origin, "digest").where("key > first_key")
            .groupBy(*KEY).agg(F.collect_set(F.concat("held", "around")).alias("earlier")))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows of ``docs`` with repeated passages cut from ``text``, and the cuts in ``removed_passages``.

    A passage is a stretch of at least ``min_words`` words that repeats an earlier document
    (by id) or an earlier place of its own, line by line and clause by clause; letter case
    and white space don't count. A clause that is repeated only in part stays, unless the
    part has 25 words or more. ``removed_passages`` has the spans as offsets in the original
    text, end exclusive.

    Null, empty and unrepeated texts stay as they are. Rows without an id rank by the
    hash of their text; rows that repeat an id never cut each other. Other columns pass
    through; a column named ``removed_passages`` is replaced.
    """
    @F.pandas_udf("text string, removed array<struct<start:int,stop:int>>")
    def cut(text: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(text, earlier):
            spans = [] if t is None else passages(t, [] if found is None else list(found), min_words)
            out.append((without(t, spans) if spans else t, [{"start": a, "stop": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    done = (keyed(docs).join(earlier_text(docs), KEY, "left")
            .withColumn("cut", cut(F.col("row.text"), F.col("earlier"))))
    return unpacked(done, docs.columns, text=F.col("cut.text"), removed_passages=F.col("cut.removed"))
