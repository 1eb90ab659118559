"""Join texts whose word shingles are similar: MinHash signatures propose, exact sets decide.

1. Every distinct text gets a signature, read as one path of labels per tree. Texts whose
   paths begin alike hang below the same node of that tree's prefix trie.
2. Texts first meet where their whole paths agree; those whose signatures agree well
   enough join one family. Then prefixes are shortened by a label, but only at nodes that
   hold texts of different families, until the target recall is met. Large groups of close
   copies join at the first level and are not compared again below shorter prefixes.
3. Texts meet the other texts of their family once, and the exact similarity decides.
   Families are supersets of the true groups and cost no text transfer.

Nodes and families of any size are cut into blocks, and each pair of blocks meets in a
cell of its own, so no task holds more than two blocks. Cells report a leader and a
count per text, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import KEY, keyed, sorted_groups, texts
from riskloom.llm.words import shingles
from riskloom.operators.components import components

WORDS, LEAST = 5, 0.8
TREES, DEPTH = 16, 6
RECALL = 0.995
#: Texts of one block: signatures are 96 bytes each, texts may be long.
SIGNATURE_BLOCK, TEXT_BLOCK = 1024, 256
_FACTORS = np.random.default_rng(7).integers(1, 2 ** 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chance_to_meet(least: float, depth: int) -> float:
    """The share of pairs of similarity ``least`` that agree in the first ``depth`` labels of any tree."""
    return 1 - (1 - least ** depth) ** TREES


def signature(runs: np.ndarray) -> bytes:
    """One byte of the smallest hash per hash function; texts agree in a share equal to their similarity."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 4096):
        np.minimum(low, (runs[at:at + 4096, None] * _FACTORS).min(0), out=low)
    return ((low ^ (low >> np.uint64(23))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8).tobytes()


def signed_texts(docs: DataFrame, words: int) -> DataFrame:
    """``text_hash``, smallest ``key`` and ``signature`` of each distinct text; the signature is null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = (shingles(t, words) for t in batch.column(2).to_pylist())
            signatures = [signature(r) if len(r) else None for r in runs]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(signatures, pa.binary())],
                                  [*KEY, "signature"])

    return (texts(docs.where("text is not null")).mapInArrow(sign, "key long, text_hash long, signature binary")
            .groupBy("text_hash").agg(F.min("key").alias("key"), F.first("signature").alias("signature")))


def cells(members: DataFrame, group: str, apart: str, block: int) -> DataFrame:
    """``members`` of groups with different values of ``apart``, each in every cell where its block meets another.

    ``alone`` marks cells of a block with itself.
    """
    counts = (members.groupBy(group).agg(F.count("*").alias("n"), F.min(apart).alias("low"), F.max(apart).alias("high"))
              .where("low < high").drop("low", "high"))
    blocks = F.ceil(F.col("n") / block)
    met = (members.join(counts, group).withColumn("block", F.pmod(F.xxhash64("text_hash"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return met.select(cell.alias("cell"), "text_hash", "block", (F.col("block") == F.col("other")).alias("alone"),
                      *[c for c in members.columns if c not in (group, apart, "text_hash")])


def leaders(ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The smallest id that each text reaches over links."""
    lead = ids
    while True:
        lower = np.where(near, lead, np.iinfo(np.int64).max).min(1)
        if (lower == lead).all():
            return lead
        lead = lower


def linked(met: DataFrame, alike: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``text_hash``, ``leader`` and ``links`` of each text in each cell; the last column is compared.

    A pair of one block is counted only in the cell of that block with itself.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(out: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["text_hash", "leader", "links"])

        out = []
        for group in sorted_groups(batches):
            ids, block = group.column(1).to_numpy(), group.column(2).to_numpy()
            near = alike(group.column(4))
            np.fill_diagonal(near, True)
            counted = near if group.column(3)[0].as_py() else near & (block[:, None] != block)
            links = counted.sum(1) - counted.diagonal()
            out.append((ids, leaders(ids, near), links.astype(np.int64)))
            if len(out) == 5000:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    return (met.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "text_hash long, leader long, links long"))


def alike_signatures(least: float) -> Callable[[pa.Array], np.ndarray]:
    """Signatures that agree in all but three standard deviations of what ``least`` gives."""
    size = TREES * DEPTH
    enough = size * least - 3 * (size * least * (1 - least)) ** 0.5

    def alike(column: pa.Array) -> np.ndarray:
        each = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, size)
        return np.concatenate([(each[i:i + 32, None] == each).sum(-1) >= enough for i in range(0, len(each), 32)])

    return alike


def alike_texts(words: int, least: float) -> Callable[[pa.Array], np.ndarray]:
    """Texts whose sets of word runs have a Jaccard similarity of ``least`` or more."""
    def alike(column: pa.Array) -> np.ndarray:
        sets = [shingles(t, words) for t in column.to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, run, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[run] > 1
        run, owner = (np.cumsum(count > 1) - 1)[run[shared]], owner[shared]
        order = np.argsort(run, kind="stable")
        run, owner = run[order], owner[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(run[-1]) + 1 if len(run) else 0, 4096):
            a, b = np.searchsorted(run, [start, start + 4096])
            holds = np.zeros((len(sets), min(4096, run[-1] + 1 - start)), np.float32)
            holds[owner[a:b], run[a:b] - start] = 1
            common += holds @ holds.T
        return common >= least * (sizes[:, None] + sizes - common) - 1e-6

    return alike


def families(signed: DataFrame, least: float, recall: float = RECALL) -> DataFrame:
    """``text_hash`` and ``root`` of the texts that the forest joins with others.

    Nodes whose texts are all of one family are left closed: nothing below them can join.
    """
    paths = signed.where("signature is not null").select("text_hash", "signature")
    placed, joined = paths.withColumn("root", F.col("text_hash")), None
    for depth in range(DEPTH, 0, -1):
        node = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(
            t, F.substring("signature", t * DEPTH + 1, F.lit(depth)))))
        open_nodes = cells(placed.select(node.alias("node"), "text_hash", "root", "signature"), "node", "root", SIGNATURE_BLOCK)
        links = linked(open_nodes, alike_signatures(least)).select("text_hash", "leader")
        joined = components(links if joined is None else links.union(joined)).toDF("text_hash", "root")
        if chance_to_meet(least, depth) >= recall:
            break
        placed = paths.join(joined, "text_hash", "left").withColumn("root", F.coalesce("root", "text_hash"))
    return joined


def near_duplicate_classes(docs: DataFrame, words: int = WORDS, least: float = LEAST) -> DataFrame:
    """``key``, ``text_hash``, ``doc_id``, ``class_key``, ``class_hash`` and ``links`` of every row.

    Two texts are linked if the sets of their runs of ``words`` words have a Jaccard
    similarity of ``least`` or more; letter case and punctuation don't count. A class
    holds all rows that links and equal texts connect, and is named by its smallest key.
    ``links`` counts the other distinct texts that a text is linked to.

    A text with fewer words than a run is one run. Texts without words are only alike if
    they are equal. Rows with null texts are each a class of their own. Rows that repeat
    id and text share a class; other columns are ignored.
    """
    signed = signed_texts(docs, words).checkpoint()
    members = families(signed, least).join(signed.select(*KEY), "text_hash").select("root", *KEY)
    whole = texts(docs).join(members.select(*KEY), KEY).dropDuplicates(KEY).select("text_hash", "text")
    met = cells(members.select("root", "text_hash"), "root", "text_hash", TEXT_BLOCK).join(whole, "text_hash")
    verified = linked(met.select("cell", "text_hash", "block", "alone", "text"), alike_texts(words, least)).checkpoint()

    links = verified.groupBy("text_hash").agg(F.sum("links").alias("links")).where("links > 0")
    roots = components(verified.select("text_hash", "leader")).toDF("text_hash", "root")
    rooted = signed.select(*KEY).join(roots, "text_hash", "left").withColumn("root", F.coalesce("root", "text_hash"))
    first = rooted.groupBy("root").agg(F.min(F.struct(*KEY)).alias("first"))
    classes = (rooted.join(first, "root").join(links, "text_hash", "left")
               .select("text_hash", F.col("first.key").alias("class_key"), F.col("first.text_hash").alias("class_hash"), "links"))
    rows = keyed(docs.select("doc_id", "text")).select(*KEY, F.col("row.doc_id").cast("long").alias("doc_id"))
    return rows.join(classes, "text_hash", "left").select(
        *KEY, "doc_id", F.coalesce("class_key", "key").alias("class_key"),
        F.coalesce("class_hash", "text_hash").alias("class_hash"), F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, least: float = LEAST) -> DataFrame:
    """One row of each class of near duplicates, that of the smallest id; columns stay as they are."""
    kept = (near_duplicate_classes(docs, words, least).where("key = class_key and text_hash = class_hash")
            .select(*KEY).distinct())
    return keyed(docs).join(kept, KEY).dropDuplicates(KEY).select("row.*")
