"""Find stretches of text that occur earlier in the corpus.

A text is cut into segments, such as lines. Every window of consecutive
segments gets a 128-bit digest; one aggregation finds the earliest document of
each digest. Digests travel, texts don't, and the aggregation combines on the
map side, so a passage that a third of all documents share costs one row per
task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import KEY, texts

LINES = r"[^\n]*\n|[^\n]+\Z"
_SCHEMA = "key long, text_hash long, position int, own_first int, high long, low long"


def segments(text: str, pattern: str) -> list[tuple[int, int]]:
    """Start and end of each segment that holds more than white space."""
    return [m.span() for m in re.finditer(pattern, text) if m.group().strip()]


def normalised(segment: str) -> str:
    """Letter case and white space don't tell two segments apart."""
    return " ".join(segment.lower().split())


def windows(text: str, pattern: str, width: int) -> list[tuple[int, int, int, int]]:
    """Position, first position in this text, and digest of each window."""
    parts = [normalised(text[a:b]) for a, b in segments(text, pattern)]
    first: dict[bytes, int] = {}
    out = []
    for i in range(len(parts) - width + 1):
        digest = xxhash.xxh3_128_digest("\n".join(parts[i:i + width]).encode())
        out.append((i, first.setdefault(digest, i), int.from_bytes(digest[:8], "little", signed=True),
                    int.from_bytes(digest[8:], "little", signed=True)))
    return out


def later_occurrences(docs: DataFrame, pattern: str, width: int) -> DataFrame:
    """``key``, ``text_hash``, ``covered``: the segment ranges that repeat earlier text.

    The occurrence in the document with the smallest key is the original; within
    that document the first one is. A range never covers its own original.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "text_hash", "position", "own_first", "high", "low"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for key, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows += [(key, text_hash, *w) for w in windows(text, pattern, width)]
                if len(rows) > 50_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = texts(docs).mapInArrow(digests, _SCHEMA)
    repeated = (found.groupBy("high", "low").agg(F.min("key").alias("first_key"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    start = F.when(F.col("key") > F.col("first_key"), F.col("position")).otherwise(
        F.greatest("position", F.col("own_first") + width))
    later = (found.join(repeated, ["high", "low"])
             .where("key > first_key or own_first < position")
             .select(*KEY, start.alias("start"), (F.col("position") + width).alias("stop")))
    return later.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("covered"))


def covered_segments(ranges, count: int) -> list[int]:
    """Merge ranges into the sorted segment positions that they cover."""
    return sorted({i for r in ranges for i in range(r["start"], min(r["stop"], count))})


def runs(positions: list[int]) -> list[tuple[int, int]]:
    """First and last of each run of consecutive positions."""
    out: list[tuple[int, int]] = []
    for p in positions:
        if out and out[-1][1] == p - 1:
            out[-1] = (out[-1][0], p)
        else:
            out.append((p, p))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans, which are sorted and apart."""
    out, at = [], 0
    for a, b in spans:
        out.append(text[at:a])
        at = b
    return "".join([*out, text[at:]])
