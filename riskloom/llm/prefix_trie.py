"""Build the prefix trie of conversations and total every subtree, band by band.

A node is a sequence of turns from the start of a conversation. It is named by 128 bits:
the exclusive or of the hashes of its turns, each hashed with its place. A node's parent
is therefore found by taking the last turn off again.

The depths of the trie are cut into bands of ``height`` turns. A node adds its values only
to its ancestors of the same band. What lies below a band's last nodes is itself a trie of
whole bands, whose totals are found in the same way, one level up, and then pass into the
band above. Neither the number of rounds nor the rows per node grow with the length of
conversations: rounds grow with its logarithm, rows are at most ``height`` per node.

Texts are reduced to hashes before anything is shuffled, and no task needs a whole
conversation: turns are numbered, and names summed, in stretches of bounded length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEIGHT = 32
#: Turn numbers of one stretch; ids of conversations that are joined into one string.
STRETCH, IDS = 1024, 4096
#: Children of one parent are spread over so many keys.
SPREAD = 256


def top() -> Column:
    """The node without turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``n_turns``, ``size`` in code points, and the hashes ``a`` and ``b`` of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", stretch.alias("stretch"),
        F.char_length(text).cast("long").alias("size"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"))
    conversation = Window.partitionBy("conv_id")
    ahead = conversation.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("conv_id", "stretch").count().select(
        "conv_id", "stretch", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"),
        F.sum("count").over(conversation).alias("n_turns"))
    place = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "a", "b"))
    return (rows.withColumn("place", place).join(stretches, ["conv_id", "stretch"])
            .withColumn("depth", F.col("before") + F.col("place"))
            .select("conv_id", "depth", "n_turns", "size", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b")))


def _xor(one: Column, other: Column) -> Column:
    return F.struct(*[one[k].bitwiseXOR(other[k]).alias(k) for k in "ab"])


def named_levels(turns: DataFrame, height: int) -> list[DataFrame]:
    """``turns`` with ``node``, ``path`` and ``root``, then the same for whole bands, bands of bands and so on.

    ``path`` has the nodes of a band from its first depth to this one; ``root`` is the node
    above the band, null in the first one.
    """
    steps = [turns]
    while (steps[-1].agg(F.max("depth")).first()[0] or 0) > height:
        whole = steps[-1].groupBy("conv_id", F.ceil(F.col("depth") / height).alias("depth")).agg(
            F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")).where(F.col("n") == height)
        steps.append(whole.drop("n").checkpoint())
    levels: list[DataFrame] = []
    for rows in reversed(steps):
        rows = rows.withColumn("band", F.floor((F.col("depth") - 1) / height))
        if levels:
            above = levels[0].select("conv_id", F.col("depth").alias("band"), F.col("node").alias("root"))
            rows = rows.join(above, ["conv_id", "band"], "left")
        else:
            rows = rows.withColumn("root", F.when(F.lit(False), top()))
        so_far = (Window.partitionBy("conv_id", "band").orderBy("depth")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        inside = F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
        rows = rows.withColumn("node", _xor(F.coalesce("root", top()), inside))
        levels.insert(0, rows.withColumn("path", F.collect_list("node").over(so_far)).drop("band"))
    return levels


def _sums(rows: DataFrame, key: str | Column) -> DataFrame:
    return rows.select(F.col(key).alias("node") if isinstance(key, str) else key.alias("node"), "leaves", "saved") \
        .groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(own: DataFrame, upper: list[DataFrame]) -> DataFrame:
    """``leaves`` and ``saved`` of every ``node``, summed over the nodes below it and itself.

    ``own`` also has ``path`` and ``root``; ``upper`` has these of whole bands, level by level.
    """
    if upper:
        below = _sums(own.where("root is not null"), "root").join(upper[0], "node")
        done = subtree_totals(below, upper[1:]).toDF("node", "more_leaves", "more_saved")
        own = own.join(done, "node", "left").select(
            "node", "path", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")])
    return _sums(own, F.explode("path"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the digest of the sorted ids of the conversations that end there.

    Ids are joined in parallel, range by range. The digest reads the joined ranges one by
    one, so a node may have any number of ends.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            out = []
            for node, ids in zip(zip(*(batch.column(i).to_pylist() for i in (0, 1))), batch.column(3).to_pylist()):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    out.append((*last, state.hexdigest()))
                last, state = node, hashlib.sha256(ids.encode())
            yield _digests(out)
        if last is not None:
            yield _digests([(*last, state.hexdigest())])

    ranges = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (ranges.select("node.a", "node.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "ends_sha256"])


def family(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id`` and ``n_children``.

    Children meet their parent in two steps, first one row per key that they are spread
    over, so that a parent of very many children doesn't land in one task.
    """
    spread = nodes.withColumn("key", F.pmod(F.xxhash64("node.a"), F.lit(SPREAD)))
    keys = spread.where("parent is not null").groupBy("parent", "key").count()
    counts = keys.groupBy(F.col("parent").alias("node")).agg(F.sum("count").alias("n_children"))
    heads = keys.drop("count").join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return (spread.join(heads, ["parent", "key"], "left").drop("key", "parent").join(counts, "node", "left")
            .withColumn("n_children", F.coalesce("n_children", F.lit(0))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per distinct start of a conversation: what its turns save when they are stored once.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``,
    null first, and equal numbers by a hash of the turn. Null roles and texts are empty, rows
    without ``conv_id`` are left out, repeated rows are turns of their own, and other columns
    are ignored. ``conversations`` names all conversations by ``conv_id``, for those without turns.

    Returns ``conv_id`` (the smallest that starts this way), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree, and
    ``ends_sha256`` of the conversations that end here. The root has depth 0. Without
    conversations there are no rows.
    """
    steps = numbered_turns(turns).checkpoint()
    ids = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))) \
        .where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    levels = named_levels(steps, height)
    rows = levels[0].withColumn("parent", _xor(F.col("node"), F.struct("a", "b")))
    rows = rows.withColumn("path", F.when(F.col("root").isNull(), F.concat(F.array(top()), "path")).otherwise(F.col("path")))
    same = ["depth", "size", "parent", "root", "path"]  # equal for all members of a node
    nodes = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                     *[F.first(c).alias(c) for c in same])
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        top().alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
        *[F.when(F.lit(False), top()).alias(c) for c in ("parent", "root")], F.array(top()).alias("path"))
    nodes = family(nodes.unionByName(root)).withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}).checkpoint()
    upper = [level.groupBy("node").agg(F.first("path").alias("path"), F.first("root").alias("root")) for level in levels[1:]]
    totals = subtree_totals(nodes.select("node", "path", "root", "leaves", "saved"), upper)
    turnless = ids.join(steps.select("conv_id"), "conv_id", "left_anti").select(top().alias("node"), "conv_id")
    ends = end_digests(rows.where("depth = n_turns").select("node", "conv_id").union(turnless))
    return (nodes.drop("leaves", "saved").join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
