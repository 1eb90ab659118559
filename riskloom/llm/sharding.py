"""Cut a corpus into shards of near equal bytes by a histogram sort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys are 63 bits: 40 of the group's hash, then 23 of the id's, so that a group of any
#: size can be cut and copies lie side by side.
KEY_BITS, ID_BITS = 63, 23
PROBE_BITS = 10
ROWS_PER_CELL = 20_000


def sort_key(group: str, id_col: str):
    """Order by group first and by id within a group, both hashed."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - KEY_BITS + ID_BITS), ID_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(id_col), 64 - ID_BITS))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``keys`` (``key``, ``size``) into ``shards`` ranges of near equal bytes.

    Each round counts the exact bytes below evenly spaced probes inside the intervals
    that still hold a cut, then keeps the probe that is close enough or narrows the
    interval to the gap between two probes. Only counts per probe reach the driver. The
    first four rounds probe between groups; only then a cut may fall within a group.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [0] * (shards - 1)
    targets = [total * j / shards for j in range(1, shards)]
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    open_at = {j: (0, 0) for j in range(shards - 1)}  # start of the interval, bytes below it
    bits = KEY_BITS
    while open_at:
        step = max(0, bits - PROBE_BITS)
        starts = sorted({lo for lo, _ in open_at.values()})
        inside = F.coalesce(*[F.when(F.shiftright("key", bits) == (lo >> bits), F.lit(lo)) for lo in starts])
        counted = (keys.withColumn("start", inside).where("start is not null")
                   .groupBy("start", F.shiftright("key", step).alias("probe")).agg(F.sum("size").alias("bytes")))
        by_start: dict[int, list[tuple[int, int]]] = {}
        for r in counted.orderBy("start", "probe").collect():
            by_start.setdefault(r["start"], []).append((r["probe"] << step, r["bytes"]))
        for j, (lo, below) in list(open_at.items()):
            for probe, size in by_start.get(lo, []):
                if below + size >= targets[j]:
                    break
                below += size
            over, under = below + size - targets[j], targets[j] - below
            if min(over, under) <= allowed or step == 0:
                found[j] = probe if under <= over else probe + (1 << step)
                del open_at[j]
            else:
                open_at[j] = (probe, below)
        bits = step
    return [found[j] for j in range(shards - 1)]


def assign_shards(rows: DataFrame, shards: int = 8, tolerance: float = 0.001, id_col: str = "doc_id",
                  group: str = "text_hash", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shards are ranges of one sort order whose total ``size`` differs by about
    ``tolerance`` of a shard, or by one row if rows are larger than that. Rows with equal
    ``group`` are neighbours and are only parted where a cut would otherwise miss the
    tolerance. Null sizes count as 0. Columns named ``shard`` and ``slot`` are replaced;
    an empty table stays empty. Rows are exchanged once.

    Slots follow cells of hashed ids, so that numbering needs no task that sees a whole
    shard: rows are numbered in their cell, and cells are stacked by their counts.
    """
    key = sort_key(group, id_col)
    keys = rows.select(key.alias("key"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size")).checkpoint()
    cuts = find_splitters(keys, shards, tolerance)
    cells = max(1, math.ceil(keys.count() / shards / ROWS_PER_CELL))
    shard = sum((F.when(key >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    packed = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), key.alias("key"), shard.alias("shard"),
                         F.pmod(F.xxhash64(id_col), F.lit(cells)).alias("cell"))
    counts = packed.groupBy("shard", "cell").count()
    ahead = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "id"))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return (packed.withColumn("within", within).join(offsets, ["shard", "cell"])
            .select(*kept, "shard", (F.col("offset") + F.col("within") - 1).cast("long").alias("slot")))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes, by UTF-8 bytes of its text plus one; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
