"""Find benchmark passages in training texts by spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import KEY, keyed, texts
from riskloom.llm.words import run_hashes, word_hashes

#: Positions that each seed compares among twelve words; the others may differ.
SEEDS = [(0, 1, 2, 5, 7, 8, 10, 11), (0, 2, 3, 4, 6, 9, 10, 11), (0, 1, 3, 5, 6, 8, 9, 11)]
SPAN = 12
#: Words kept on each side of a hit for its verification.
REACH = 64
FILTER_BITS = 24


def seed_hits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all seeds in a text."""
    each = [run_hashes(words, s) ^ np.uint64(n) for n, s in enumerate(SEEDS)]
    return np.tile(np.arange(len(each[0])), len(SEEDS)), np.concatenate(each)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``words``, ``at`` and ``seed``: one row per item with its word hashes and seeds."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t) for t in batch.column(1).to_pylist()]
            hits = [seed_hits(w) for w in words]
            yield pa.record_batch(
                [batch.column(0), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
                 pa.array([p.astype(np.int32) for p, _ in hits], pa.list_(pa.int32())),
                 pa.array([h.view(np.int64) for _, h in hits], pa.list_(pa.int64()))], ["item_id", "words", "at", "seed"])

    return (benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
            .mapInArrow(hashed, "item_id long, words array<long>, at array<int>, seed array<long>"))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit per hash bucket that some benchmark seed falls into: 2 MB whatever the benchmark's size."""
    bucket = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    parts = (seeds.select(bucket.alias("b")).groupBy(F.bitmap_bucket_number("b").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("b")).alias("bits"))).collect()
    bits = np.zeros((1 << FILTER_BITS) // 32768 * 4096, np.uint8)
    for r in parts:
        bits[(r["part"] - 1) * 4096:r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def hit_regions(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The stretches of each text around seeds that pass the filter, with those seeds."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        for batch in batches:
            out = []
            for key, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = word_hashes(text)
                if len(words) < SPAN:
                    continue
                at, seed = seed_hits(words)
                bucket = (seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                hit = np.flatnonzero(kept[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1)
                hit = hit[np.argsort(at[hit], kind="stable")]
                for part in np.split(hit, np.flatnonzero(np.diff(at[hit]) > 2 * REACH) + 1) if len(hit) else []:
                    start, stop = max(0, at[part[0]] - REACH), at[part[-1]] + SPAN + REACH
                    out.append((key, text_hash, int(start), words[start:stop].view(np.int64),
                                at[part].astype(np.int32), seed[part].view(np.int64)))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(map(list, zip(*out)), kinds)],
                                      [*KEY, "start", "words", "at", "seed"])

    return texts(docs).mapInArrow(
        scan, "key long, text_hash long, start int, words array<long>, at array<int>, seed array<long>")


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First and last item word and number of equal words of the best aligned stretch.

    A word that differs costs as much as three equal ones earn, so at least three
    quarters of a stretch are equal.
    """
    first = max(0, -shift)
    same = item[first:len(text) - shift] == text[max(0, shift):shift + len(item)]
    sums = np.concatenate([[0], np.where(same, 1, -3).cumsum()])
    gain = sums - np.minimum.accumulate(sums)
    stop = int(gain.argmax())
    start = int(sums[:stop + 1].argmin())
    return first + start, first + stop, int(same[start:stop].sum())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: int = SPAN) -> DataFrame:
    """Documents that hold benchmark passages, one row per pair of document and item.

    Columns: ``key`` (the document id), ``text_hash``, ``item_id``, ``matched`` (equal
    words), ``item_start`` and ``item_stop`` (word positions in the item) and
    ``text_start`` (word position in the text).

    Every run of twelve words is hashed under masks that skip some positions; hashes
    that a benchmark text shares are verified word by word around the hit. An overlap
    counts with at least ``least`` equal words and three quarters equal. Texts or items
    under twelve words, empty and null ones match nothing; rows that repeat id and text
    give one result; other columns are ignored.
    """
    items = benchmark_seeds(benchmark)
    seeds = items.select("item_id", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("item_id", "s.*")
    regions = hit_regions(docs, seed_filter(seeds)).checkpoint()
    hits = (regions.select(*KEY, "start", F.explode(F.arrays_zip("at", "seed")).alias("s"))
            .select(*KEY, "start", F.col("s.at").alias("text_at"), "s.seed"))
    lined_up = (hits.join(seeds, "seed").select(*KEY, "start", "item_id", (F.col("text_at") - F.col("at")).alias("shift"))
                .distinct())

    @F.pandas_udf("first int, last int, matched int")
    def verify(text: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_stretch(*x) for x in zip(text, item, shift)], columns=["first", "last", "matched"])

    found = (lined_up.join(regions.select(*KEY, "start", "words"), [*KEY, "start"])
             .join(items.select("item_id", F.col("words").alias("item")), "item_id")
             .withColumn("m", verify("words", "item", F.col("shift") - F.col("start")))
             .where(F.col("m.matched") >= least))
    best = F.max_by(F.struct("m.first", "m.last", (F.col("shift") + F.col("m.first")).alias("at")),
                    F.struct("m.matched", -F.col("shift")))
    return (found.groupBy(*KEY, "item_id").agg(F.max("m.matched").alias("matched"), best.alias("b"))
            .select(*KEY, "item_id", "matched", F.col("b.first").alias("item_start"), F.col("b.last").alias("item_stop"),
                    F.col("b.at").alias("text_start")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns stay as they are."""
    found = find_benchmark_passages(docs, benchmark).select(*KEY).distinct()
    return keyed(docs).join(found, KEY, "left_anti").select("row.*")
