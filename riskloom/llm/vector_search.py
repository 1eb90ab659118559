"""Exact top-k search by inner product: branch and bound over blocks of dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block of candidates and of queries; a task holds one block of each.
CANDIDATES, QUERIES = 8192, 1024
DIMENSIONS = 16


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    bad = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    return x.where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & ~bad).select(
        "vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, left: list[np.ndarray],
                  query_left: list[float], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of one block, best first, ties to the smaller id.

    ``columns`` holds one row per dimension. After each block of dimensions a candidate
    can gain at most the product of the lengths of what remains of both vectors;
    candidates that cannot reach the k-th best score are dropped and the rest compacted.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive))
    floor = -math.inf
    for n, at in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(at, at + DIMENSIONS)
        score = score + query[part] @ (columns[part] if len(alive) == len(ids) else columns[part][:, alive])
        gain = query_left[n + 1] * left[n + 1][alive]
        if len(alive) > k:
            floor = max(floor, np.partition(score - gain, len(alive) - k)[len(alive) - k])
            keep = score + gain >= floor - 0.5 - 1e-9 * abs(floor)
            alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][order], score[order].astype(np.int64)


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field("vec_id").to_numpy()
    return ids, rows.field("v").flatten().to_numpy().reshape(len(ids), -1)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of the k best others of every query.

    ``vectors`` has ``vec_id`` and an integer array ``v``. Blocks of queries meet blocks
    of candidates; a task keeps k rows per query, and one window merges them. Vectors
    meet only those of the same length; a query with fewer than k others gets them all.
    Rows that repeat both id and vector count once; other columns are ignored. Scores are
    exact while products of lengths stay below 2**53; longer vectors raise an error.
    """
    rows = vectors.select("vec_id", "v").where(F.size("v") > 0).distinct()
    slices = max(1, math.ceil(rows.count() / CANDIDATES))

    def blocks(frame: DataFrame, n: int, name: str) -> DataFrame:
        return (frame.groupBy(F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name))
                .agg(F.collect_list(F.struct("vec_id", "v")).alias(f"{name}_rows")))

    candidates = blocks(rows, slices, "slice")
    queries = blocks(rows.where(is_query), max(1, math.ceil(slices * CANDIDATES / QUERIES / 16)), "part")
    met = candidates.join(queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))),
                          ["length", "slice"]).select("slice_rows", "part_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, found = _matrix(batch.column(0)[i].values)
                query_ids, query = _matrix(batch.column(1)[i].values)
                spread = np.argsort(-np.square(found.astype(float)).sum(0), kind="stable")
                columns = np.ascontiguousarray(found[:, spread].T, dtype=float)
                query = query[:, spread].astype(float)
                steps = range(0, columns.shape[0] + DIMENSIONS, DIMENSIONS)
                left = [np.sqrt(np.square(columns[s:]).sum(0)) for s in steps]
                query_left = np.stack([np.sqrt(np.square(query[:, s:]).sum(1)) for s in steps], 1)
                if left[0].max() * query_left[:, 0].max() >= 2.0 ** 53:
                    raise ValueError("vectors are too long for exact scores")
                for own, q, rest in zip(query_ids, query, query_left):
                    best, score = best_of_block(q, own, ids, columns, left, rest, k)
                    yield pa.record_batch([pa.array(np.full(len(best), own)), pa.array(best), pa.array(score)],
                                          ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (met.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
