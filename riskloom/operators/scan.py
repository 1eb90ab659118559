"""Exact top-k by blocks: every block of queries meets every part of the posts once.

Neither side passes through the driver, and a task holds one block and one part of bounded
size, whatever the number of posts and queries. Blocks and parts are as large as a task can
hold, because each part is sent once for every block and each block once for every part.

Within a task, posts and queries with the same leading term lie together and are scored
tile by tile, in memory that only the tile's size decides. The largest weight of each term
in a chunk of posts bounds what a query can reach there; queries whose k-th best hit is
already better skip the chunk. A task returns k rows per query.

Every eligible post has a score, zeros included, so posts that share no term with a query
fill its result in order of their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Posts of a part and queries of a block, at most; posts that are worth a task of their own.
POSTS, QUERIES, FEWEST = 65_536, 32_768, 2_048
#: Queries of a tile, and scores that a task holds at once.
TILE, CELLS = 2_048, 1_000_000
#: Similarities are compared as whole numbers of this many parts.
PLACES = 10 ** 9
#: A term that meets in more than one of so many pairs of a tile is multiplied for all pairs at once.
COMMON = 300


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of each entry of the columns ``terms`` and ``weights``."""
    terms, weights = (table.column(c).combine_chunks() for c in ("terms", "weights"))
    sizes = terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy().astype(np.int64), weights.flatten().to_numpy()


def _numbers(column: pa.ChunkedArray, missing: float) -> np.ndarray:
    return column.cast(pa.float64()).fill_null(missing).to_numpy()


def _by_leading_term(rows: pa.Table) -> pa.Table:
    row, term, weight = _vectors(rows)
    order = np.lexsort((-weight, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    lead = np.full(len(rows), -1)
    lead[row[first]] = term[first]
    return rows.take(np.argsort(lead, kind="stable"))


def _by_term(row: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int) -> tuple[np.ndarray, ...]:
    """The entries in order of their terms, and where those of each term start."""
    order = np.argsort(term, kind="stable")
    return row[order], term[order], weight[order], np.concatenate([[0], np.cumsum(np.bincount(term, minlength=terms))])


def products(posts: tuple[np.ndarray, ...], queries: tuple[np.ndarray, ...], n_posts: int, n_queries: int) -> np.ndarray:
    """The inner product of every post with every query; both are given as by ``_by_term``.

    Common terms are one matrix product, others are added for the pairs that have them.
    """
    (p_row, p_term, p_weight, p_at), (q_row, q_term, q_weight, q_at) = posts, queries
    pairs = np.diff(p_at) * np.diff(q_at)
    common = np.flatnonzero(pairs * COMMON > n_posts * n_queries)
    place = np.full(len(pairs), -1)
    place[common] = np.arange(len(common))
    left, right = np.zeros((n_posts, len(common))), np.zeros((len(common), n_queries))
    a, b = place[p_term] >= 0, place[q_term] >= 0
    left[p_row[a], place[p_term[a]]] = p_weight[a]
    right[place[q_term[b]], q_row[b]] = q_weight[b]
    out = left @ right
    pairs[common] = 0
    for t in np.flatnonzero(pairs):
        p, q = slice(p_at[t], p_at[t + 1]), slice(q_at[t], q_at[t + 1])
        out[p_row[p, None], q_row[q]] += p_weight[p, None] * q_weight[q]
    return out


def best_of_part(posts: pa.Table, queries: pa.Table, least: float = 0.0) -> pa.Table:
    """``qid``, ``content_id`` and ``similarity`` of the best posts of this part for each query.

    Only similarities of ``least`` or more count, rounded to nine places.
    """
    posts, queries = _by_leading_term(posts), _by_leading_term(queries)
    ids = posts.column("content_id").to_numpy()
    later = np.empty(len(ids), np.int64)
    later[np.argsort(ids.astype(str), kind="stable")[::-1]] = np.arange(len(ids))  # larger for smaller ids
    k = queries.column("k").to_numpy()
    labels = pc.unique(queries.column("label").cast(pa.string())).drop_null()
    wanted, found = (pc.index_in(table.column(c).cast(pa.string()), value_set=labels).fill_null(none).to_numpy()
                     for table, c, none in ((queries, "label", -1), (posts, "risk_label", -2)))
    low, high = _numbers(queries.column("lo"), -math.inf), _numbers(queries.column("hi"), math.inf)
    at, excluding = _numbers(posts.column("t"), math.nan), {}
    for q, post in enumerate(queries.column("exclude").to_pylist()):
        if post is not None:
            excluding.setdefault(post, []).append(q)
    excluded = np.array([(p, q) for p, post in enumerate(ids) for q in excluding.get(post, ())] if excluding else [], np.int64).reshape(-1, 2)
    (row, term, weight), (q_row, q_term, q_weight) = _vectors(posts), _vectors(queries)
    terms = int(max(term.max(initial=0), q_term.max(initial=0))) + 1

    floor = np.full(len(k), (round(least * PLACES) << 32) - 1, np.int64)  # the k-th best so far, as a rank
    best = [*[np.empty(0, np.int64)] * 3, np.empty(0)]  # query, post, rank (similarity first, then the smaller id), similarity
    fresh: list[list[np.ndarray]] = []

    def merged() -> list[np.ndarray]:
        """The k best of ``best`` and ``fresh`` for each query; raises ``floor``."""
        rows = [np.concatenate(x) for x in zip(best, *fresh)]
        order = np.lexsort((-rows[2], rows[0]))
        place = np.arange(len(order)) - np.searchsorted(rows[0][order], rows[0][order])
        last = order[place == k[rows[0][order]] - 1]
        floor[rows[0][last]] = rows[2][last]
        return [x[order[place < k[rows[0][order]]]] for x in rows]

    chunk = max(1, CELLS // min(len(k), TILE))
    for start in range(0, len(ids), chunk):
        stop = min(start + chunk, len(ids))
        a, b = np.searchsorted(row, [start, stop])
        largest = np.zeros(terms)
        np.maximum.at(largest, term[a:b], weight[a:b])
        reach = np.bincount(q_row, q_weight * largest[q_term], len(k))
        reaching = np.flatnonzero((np.ceil(reach * PLACES).astype(np.int64) + 1 << 32) > floor)
        own = _by_term(row[a:b] - start, term[a:b], weight[a:b], terms)
        barred = excluded[slice(*np.searchsorted(excluded[:, 0], [start, stop]))]
        for active in np.split(reaching, range(TILE, len(reaching), TILE)) if len(reaching) else ():
            column = np.full(len(k), -1)
            column[active] = np.arange(len(active))
            mine = slice(*np.searchsorted(q_row, [active[0], active[-1] + 1]))
            kept = column[q_row[mine]] >= 0
            asked = _by_term(column[q_row[mine]][kept], q_term[mine][kept], q_weight[mine][kept], terms)
            similarity = products(own, asked, stop - start, len(active))
            post, q = barred[column[barred[:, 1]] >= 0].T
            similarity[post - start, column[q]] = -math.inf
            post, q = np.nonzero(similarity >= (floor[active] >> 32) / PLACES - 1 / PLACES)
            similarity, post, q = similarity[post, q], post + start, active[q]
            rank = np.rint(similarity * PLACES).astype(np.int64) << 32 | later[post]
            fits = ((rank > floor[q]) & ((wanted[q] == -1) | (found[post] == wanted[q]))
                    & ((low[q] == -math.inf) | (at[post] >= low[q])) & ((high[q] == math.inf) | (at[post] < high[q])))
            fresh.append([x[fits] for x in (q, post, rank, similarity)])
            if sum(len(x[0]) for x in fresh) > len(best[0]) // 2:
                best, fresh = merged(), []
    best = merged()
    return pa.table({"qid": queries.column("qid").take(best[0]), "content_id": posts.column("content_id").take(best[1]),
                     "similarity": best[3]})


def with_vectors(rows: pa.Table) -> pa.Table:
    """The posts among ``rows``, each with the terms and weights of its vector, which is a row of its own."""
    is_post = rows.column("is_post")
    posts, vectors = rows.filter(is_post), rows.filter(pc.invert(is_post)).combine_chunks()
    at = pc.index_in(posts.column("content_id"), value_set=vectors.column("content_id").combine_chunks())
    found = vectors.select(["terms", "weights"]).take(at)
    return posts.drop_columns(["terms", "weights"]).append_column("terms", found.column("terms")).append_column("weights", found.column("weights"))


def cuts(n_queries: int, n_posts: int, cores: int) -> tuple[int, int]:
    """How many blocks of queries and parts of posts there are: as few as fit a task and keep all cores at work."""
    blocks = max(1, math.ceil(n_queries / QUERIES))
    return blocks, max(math.ceil(n_posts / POSTS), min(math.ceil(cores / blocks), math.ceil(n_posts / FEWEST)), 1)


def block_top_k(queries: DataFrame, posts: DataFrame, vectors: DataFrame, n_queries: int, n_posts: int, least: float = 0.0) -> DataFrame:
    """The best posts of each part for every query: ``qid``, ``content_id``, ``similarity``.

    ``queries``: qid, k, label, lo, hi, exclude, terms, weights. ``posts``: content_id,
    risk_label, t. ``vectors``: content_id, terms, weights. The counts only decide how finely
    both are cut. Posts and vectors are sent to their part as they are and meet there, so
    vectors are not shuffled for a join first.
    """
    rows = posts.withColumn("is_post", F.lit(True)).unionByName(vectors.withColumn("is_post", F.lit(False)), allowMissingColumns=True)
    blocks, parts = cuts(n_queries, n_posts, posts.sparkSession.sparkContext.defaultParallelism)

    def dealt(frame: DataFrame, own: str, key: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in its own part or block, once for every block or part that it meets."""
        met = frame.select("*", F.pmod(F.xxhash64(key), F.lit(n)).alias(own)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        # A fixed number of partitions keeps small inputs with much work apart; with spare ones, few cells share a task.
        return met.withColumn("cell", F.col("part") * blocks + F.col("block")).drop("part", "block") \
            .repartition(4 * parts * blocks, "cell")

    schema = T.StructType([queries.schema["qid"], T.StructField("content_id", T.StringType()), T.StructField("similarity", T.DoubleType())])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return best_of_part(with_vectors(left), right, least)
        return pa.table({"qid": right.column("qid").slice(0, 0), "content_id": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})

    return (dealt(rows, "part", "content_id", parts, "block", blocks).groupBy("cell")
            .cogroup(dealt(queries, "block", "qid", blocks, "part", parts).groupBy("cell")).applyInArrow(score, schema))
