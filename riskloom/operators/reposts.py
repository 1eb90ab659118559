"""Find groups of posts with nearly the same words.

Posts are first reduced to their distinct sets of words; a text that was posted a million
times is one set. Two sets that are similar enough differ in at most d words. So if all
words are dealt into d + 1 parts, such sets agree in at least one whole part. Sets are
therefore only compared with those that have exactly the same words in one part, which few
sets have by chance. The comparison itself is exact, and no similar pair is missed.

Sets that share a part are cut into blocks, and each pair of blocks is compared in a place
of its own. A comparison reports the smallest set that each set is connected to, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import is_high_risk
from riskloom.functions.text import tokens
from riskloom.operators.components import components

LEAST = 0.9
#: Sets of one block; sets that a task compares; keys over which posts of one text are spread.
BLOCK, TASK_SETS, SPREAD = 1024, 50_000, 64


def part_counts(size: Column, least: float) -> Column:
    """Into how many parts words are dealt to compare a set of ``size`` words with any that may be similar.

    A larger set of m words differs from a similar one in at most 2m(1 - least)/(1 + least)
    words. High counts are rounded up to a few steps, so that a set has few of them.
    """
    def parts(m: Column) -> Column:
        needed = F.floor(2 * m * (1 - least) / (1 + least) + 1e-9) + 1
        step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(needed)) - 2).cast("long"))
        return F.ceil(needed / step) * step

    return F.array_distinct(F.transform(F.sequence(size, F.floor(size / least + 1e-9).cast("int")), parts))


def shared_parts(sets: DataFrame, least: float) -> DataFrame:
    """``set``, ``words`` and the ``key`` of each part of its words."""
    dealt = sets.withColumn("parts", F.explode(part_counts(F.size("words"), least)))
    keys = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.xxhash64(
        "parts", i, F.filter("words", lambda w: F.pmod(w, F.col("parts")) == i)))
    return dealt.select("set", "words", F.explode(keys).alias("key"))


def leaders(words: list[np.ndarray], least: float) -> np.ndarray:
    """For each set, the first one that it is connected to by similarities of ``least`` or more."""
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    _, word = np.unique(np.concatenate(words), return_inverse=True)
    order = np.argsort(word, kind="stable")
    word, owner = word[order], owner[order]
    common = np.zeros((len(words), len(words)), np.float32)
    for start in range(0, word[-1] + 1, 4096):
        a, b = np.searchsorted(word, [start, start + 4096])
        has = np.zeros((len(words), min(4096, word[-1] + 1 - start)), np.float32)
        has[owner[a:b], word[a:b] - start] = 1
        common += has @ has.T
    similar = common >= least * (sizes[:, None] + sizes - common) - 1e-6
    first = np.arange(len(words))
    while True:
        lower = np.where(similar, first, len(words)).min(1)
        if (lower == first).all():
            return first
        first = lower


def similar_sets(sets: DataFrame, least: float = LEAST) -> DataFrame:
    """``set`` and ``root``: the smallest set that it is connected to, for sets with a similar one.

    ``sets`` has ``set`` (an id) and ``words``, the distinct hashes of its words.
    """
    keyed = shared_parts(sets, least)
    counts = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    met = (keyed.join(counts, "key").withColumn("block", F.pmod(F.xxhash64("set"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "set", "words")).checkpoint()
    tasks = max(1, math.ceil(met.count() / TASK_SETS))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("set", "ascending")])
        cell, words = table.column("cell").to_numpy(), table.column("words").combine_chunks()
        flat, ends = words.flatten().to_numpy(), np.cumsum(words.value_lengths().to_numpy())
        each = np.split(flat, ends[:-1])
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        first = np.concatenate([a + leaders(each[a:b], least) if b - a > 1 else [a] for a, b in zip(cuts, cuts[1:])])
        linked = np.flatnonzero(first != np.arange(len(first)))
        names = table.column("set")
        return pa.table({"set": names.take(linked), "leader": names.take(first[linked])})

    links = (met.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
             .applyInArrow(lambda t: compare(t.drop_columns("task")), "set string, leader string"))
    return components(links).toDF("set", "root")


def campaign_members(content: DataFrame, least: float = LEAST) -> DataFrame:
    """``content_id`` and ``campaign_id`` of every post in a campaign of two or more.

    Two posts are linked if the words of their texts have a Jaccard similarity of ``least``
    or more. A campaign is what links connect, and is named by its smallest content_id.
    Posts without words belong to none.
    """
    words = F.array_sort(F.array_distinct(tokens(F.col("post_text"))))
    posts = content.select("content_id", words.alias("text")).where(F.size("text") > 0).select(
        "content_id", F.transform("text", lambda w: F.xxhash64(w)).alias("words"), F.md5(F.array_join("text", " ")).alias("text"),
        F.pmod(F.xxhash64("content_id"), F.lit(SPREAD)).alias("part"))
    # Posts of one text meet in two steps, so that a very common one isn't gathered in one task.
    parts = posts.groupBy("text", "part").agg(F.min("content_id").alias("set"), F.count("*").alias("n"), F.first("words").alias("words")).checkpoint()
    sets = parts.groupBy("text").agg(F.min("set").alias("set"), F.sum("n").alias("n"), F.first("words").alias("words"))
    rooted = sets.join(similar_sets(sets.select("set", "words"), least), "set", "left").where("root is not null or n > 1")
    named = rooted.select("text", F.coalesce("root", "set").alias("campaign_id"))
    return posts.select("content_id", "text", "part").join(parts.select("text", "part").join(named, "text"), ["text", "part"]) \
        .select("content_id", "campaign_id")


def campaigns(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Size, authors, risk and time span of each campaign. Unscored posts count as high risk."""
    return members.join(joined.select("content_id", "user_id", "risk_label", "timestamp"), "content_id").groupBy("campaign_id").agg(
        F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"),
        F.count_if(is_high_risk(F.col("risk_label"))).alias("high_risk_posts"),
        F.min("timestamp").alias("first_post"), F.max("timestamp").alias("last_post"))
