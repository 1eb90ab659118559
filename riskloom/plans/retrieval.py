"""Retrieval jobs: free-text search, filtered search, similar cases, neighbours, evaluation.

The index holds the TF-IDF vector of every content row under the vocabulary fitted on all
of them. It is stored on first use, and every later search of the same content reads it.
Queries are vectorised under the same vocabulary and IDF.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import case_query_text
from riskloom.operators import features
from riskloom.operators.joins import Snapshot, load_snapshot
from riskloom.operators.retrieval import (HIT_COLUMNS, approximate_top_k, default_k, postings_of, top_k_search,
                                          with_hit_columns)
from riskloom.plans.outputs import output_dir
from riskloom.plans.search_index import StoredIndex, create_index, index_for, index_path, open_index, update_index
from riskloom.session import hold
from riskloom.sources.ingest import CONTENT_SQL, clean_posts
from riskloom.sources.tables import scan_table
from riskloom.sources.versions import fingerprint, published
from riskloom.operators.features import TERMS_CTE

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
FULL_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


@dataclass
class SearchIndex:
    """A stored index and the posts that it is searched for."""

    snapshot: Snapshot
    stored: StoredIndex

    @property
    def vocab(self) -> DataFrame:
        return self.stored.vocab

    @property
    def postings(self) -> DataFrame:
        return postings_of(self.stored.vectors)


def build_index(snapshot: Snapshot, path: str) -> SearchIndex:
    """The index of ``snapshot`` below ``path``, fitted and stored if this content has none yet."""
    hold("index", snapshot.content)
    return SearchIndex(snapshot, index_for(snapshot.content, path, fingerprint(snapshot.content)))


def load_index(spark: SparkSession, root: str, path: str | None = None) -> SearchIndex:
    return build_index(load_snapshot(spark, root), path or output_dir(spark, "search_index", root))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log, one row per query_id (repeated rows are copies)."""
    return scan_table(spark, root, "search_requests").dropDuplicates(["query_id"])


def bound_seconds(text: Column, upper: bool) -> Column:
    """Epoch seconds of a date or full-time bound (lower inclusive, upper exclusive)."""
    as_date = F.when(text.rlike(DATE_ONLY), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    as_time = F.when(text.rlike(FULL_TIME),
                     F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")))
    secs = F.unix_seconds(F.coalesce(as_date, as_time))
    if upper:
        secs = secs + F.when(as_time.isNotNull(), 1).otherwise(0)
    return secs


def request_specs(requests: DataFrame, use_filters: bool) -> DataFrame:
    """qid, k, label, lo, hi, exclude, reason (null when the request is served)."""
    k = default_k(F.col("top_k"))
    if use_filters:
        label = F.when(F.col("risk_label").isNotNull() & (F.col("risk_label") != ""), F.col("risk_label"))
        lo, hi = bound_seconds(F.col("date_from"), False), bound_seconds(F.col("date_to"), True)
        bad_from = F.col("date_from").isNotNull() & lo.isNull()
        bad_to = F.col("date_to").isNotNull() & hi.isNull()
    else:
        label = lo = hi = F.lit(None)
        bad_from = bad_to = F.lit(False)
    reason = F.concat_ws("; ",
                         F.when(F.col("top_k") < 0, F.lit("negative top_k")),
                         F.when(bad_from, F.lit("malformed date_from")),
                         F.when(bad_to, F.lit("malformed date_to")))
    return requests.select(
        F.col("query_id").alias("qid"), k.alias("k"), label.cast("string").alias("label"),
        lo.cast("long").alias("lo"), hi.cast("long").alias("hi"),
        F.lit(None).cast("string").alias("exclude"),
        F.when(reason != "", reason).alias("reason"),
    )


def search_hits(index: SearchIndex, requests: DataFrame, use_filters: bool, cover: float | None = None) -> DataFrame:
    """qid, rank, content_id, similarity for all valid requests; with ``cover``, by the approximate search."""
    specs = request_specs(requests, use_filters).where(F.col("reason").isNull())
    qvecs = features.text_vectors(requests.withColumnRenamed("query_id", "qid"), "qid", F.col("query"),
                                  index.vocab)
    if cover is None:
        return top_k_search(qvecs, specs, index.stored.vectors, index.snapshot.joined)
    return approximate_top_k(qvecs, specs, index.stored.vectors, index.snapshot.joined, cover)


def _search(index: SearchIndex, requests: DataFrame, use_filters: bool, cover: float | None = None) -> DataFrame:
    hits = search_hits(index, requests, use_filters, cover)
    return with_hit_columns(hits, index.snapshot.joined).select(
        F.col("qid").alias("query_id"), "rank", "content_id", "similarity", *HIT_COLUMNS)


def search_posts(spark: SparkSession, root: str) -> DataFrame:
    """Top-k posts for every search request, without filters."""
    return _search(load_index(spark, root), search_requests(spark, root), use_filters=False)


def filtered_search(spark: SparkSession, root: str) -> DataFrame:
    """Top-k posts per request among posts matching its label and time filters."""
    return _search(load_index(spark, root), search_requests(spark, root), use_filters=True)


def approx_search(spark: SparkSession, root: str, cover: float = 0.9) -> DataFrame:
    """Filtered search in which only the rarest terms of a request propose posts; similarities are exact."""
    return _search(load_index(spark, root), search_requests(spark, root), use_filters=True, cover=cover)


def search_saved_index(spark: SparkSession, root: str, cutoff: str = "2026-10-01 00:00:00",
                       out_dir: str | None = None) -> DataFrame:
    """Filtered search over an index fitted on the posts that arrived before ``cutoff`` and updated with all others.

    Later posts don't change the vocabulary or the IDF; terms outside the vocabulary are ignored.
    """
    snapshot = load_snapshot(spark, root)
    early = clean_posts(scan_table(spark, root, "posts").where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp")))
    hold("index", snapshot.content)
    path = index_path(out_dir or output_dir(spark, "search_saved_index", root), fingerprint(early))
    if published(spark, path) is None:
        create_index(early, path)
    update_index(snapshot.content, path)
    return _search(SearchIndex(snapshot, open_index(spark, path)), search_requests(spark, root), use_filters=True)


def approx_nearest_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate k nearest other posts of every post with a non-zero vector."""
    from riskloom.operators.approx import approx_neighbours
    return approx_neighbours(load_index(spark, root).stored.vectors, k)


def rejected_requests(requests: DataFrame) -> DataFrame:
    return request_specs(requests, True).where(F.col("reason").isNotNull()) \
        .select(F.col("qid").alias("query_id"), "reason")


def batch_search(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Serve the whole request log: store hits and rejected requests, return the hits."""
    out = out_dir or output_dir(spark, "batch_search", root)
    requests = search_requests(spark, root)
    rejected_requests(requests).write.mode("overwrite").parquet(f"{out}/rejected")
    _search(load_index(spark, root), requests, use_filters=True) \
        .write.mode("overwrite").parquet(f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")


def requested_cases(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Distinct requested content_ids that name a content row exactly."""
    ids = requests.select("content_id").where(F.col("content_id").isNotNull()).distinct()
    return snapshot.content.join(ids, "content_id", "left_semi")


def case_search(index: SearchIndex, cases: DataFrame, k: int = 5) -> DataFrame:
    """Neighbours of each case by its case text, never the case itself: qid, rank, content_id, similarity."""
    qtext = cases.select(F.col("content_id").alias("qid"), case_query_text().alias("q"))
    qvecs = features.text_vectors(qtext, "qid", F.col("q"), index.vocab)
    specs = cases.select(F.col("content_id").alias("qid"), F.lit(k).alias("k"),
                         F.lit(None).cast("string").alias("label"), F.lit(None).cast("long").alias("lo"),
                         F.lit(None).cast("long").alias("hi"), F.col("content_id").alias("exclude"))
    return top_k_search(qvecs, specs, index.stored.vectors, index.snapshot.joined)


def similar_cases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    index = load_index(spark, root)
    cases = requested_cases(index.snapshot, scan_table(spark, root, "moderation_requests"))
    hits = case_search(index, cases, k)
    cols = ["risk_label", "risk_score", "timestamp", "category"]
    return with_hit_columns(hits, index.snapshot.joined, cols).select(
        F.col("qid").alias("case_id"), "rank", "content_id", "similarity", *cols)


def neighbours(index: SearchIndex, query_ids: DataFrame, k: int = 5) -> DataFrame:
    """Nearest other posts by stored vector: query_id, rank, content_id, similarity."""
    qids = query_ids.select(F.col("content_id").alias("qid")).distinct()
    own = index.stored.vectors.join(qids.withColumnRenamed("qid", "content_id"), "content_id", "left_semi")
    qvecs = postings_of(own).withColumnRenamed("content_id", "qid")
    specs = qids.select("qid", F.lit(k).alias("k"), F.lit(None).cast("string").alias("label"),
                        F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi"),
                        F.col("qid").alias("exclude"))
    hits = top_k_search(qvecs, specs, index.stored.vectors, index.snapshot.joined)
    return hits.select(F.col("qid").alias("query_id"), "rank", "content_id", "similarity")


def nearest_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    index = load_index(spark, root)
    cases = requested_cases(index.snapshot, scan_table(spark, root, "moderation_requests"))
    return neighbours(index, cases.select("content_id"), k)


def sample_queries_of(content: DataFrame, n: int = 120, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct ids chosen by a seeded hash, independent of partitioning."""
    ids = content.select("content_id").distinct()
    return ids.orderBy(F.xxhash64(F.lit(seed), F.col("content_id")), F.col("content_id")).limit(n)


def sample_queries(spark: SparkSession, root: str, n: int = 120, seed: int = 42) -> DataFrame:
    return sample_queries_of(load_snapshot(spark, root).content, n, seed)


def label_hit_rate(neigh: DataFrame, content: DataFrame, query_ids: DataFrame, name: str) -> DataFrame:
    """Share of query posts with a same-label neighbour; 0 when there are no queries."""
    labels = content.select("content_id", "manual_label")
    q = query_ids.select(F.col("content_id").alias("query_id")).distinct() \
        .join(labels.withColumnRenamed("content_id", "query_id").withColumnRenamed("manual_label", "ql"),
              "query_id")
    pairs = neigh.join(labels, "content_id").select("query_id", (F.col("manual_label")).alias("nl"))
    per_query = q.join(pairs, "query_id", "left").groupBy("query_id").agg(
        F.max(F.when(F.col("nl") == F.col("ql"), 1).otherwise(0)).alias("hit"))
    return per_query.agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.coalesce(F.avg("hit"), F.lit(0.0)).cast("double").alias(name),
    )


def label_recall_at_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    index = load_index(spark, root)
    cases = requested_cases(index.snapshot, scan_table(spark, root, "moderation_requests")).select("content_id")
    neigh = neighbours(index, cases, k)
    return label_hit_rate(neigh, index.snapshot.content, cases, "label_recall_at_k")


def retrieval_metrics(index: SearchIndex, n: int = 120, seed: int = 42, k: int = 5) -> DataFrame:
    sample = sample_queries_of(index.snapshot.content, n, seed)
    neigh = neighbours(index, sample, k)
    return label_hit_rate(neigh, index.snapshot.content, sample, f"label_recall_at_{k}")


def evaluate_retrieval(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Label hit rate of the 5 nearest neighbours over a seeded sample; stores the metric table."""
    out = out_dir or output_dir(spark, "evaluate_retrieval", root)
    retrieval_metrics(load_index(spark, root), 120, seed).write.mode("overwrite") \
        .parquet(f"{out}/retrieval_metrics")
    return spark.read.parquet(f"{out}/retrieval_metrics")


# ---------------------------------------------------------------- DuckDB statements of the expected results


# Query vectors of a relation qsrc(qid, qtext) under the corpus vocabulary.
_QVEC_CTE = r"""
qtoks AS (SELECT qid, regexp_extract_all(lower(qtext), '[\p{L}\p{N}_]{2,}') AS t FROM qsrc),
qterms AS (SELECT qid, unnest(t || list_transform(range(1, len(t)),
                                                  lambda i: t[i] || ' ' || t[i + 1])) AS term
           FROM qtoks),
qtf AS (SELECT qid, term, count(*) AS tf FROM qterms GROUP BY qid, term),
qraw AS (SELECT q.qid, v.term_id, q.tf * v.idf AS raw FROM qtf q JOIN vocab v ON q.term = v.term),
qvec AS (SELECT qid, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY qid)) AS w FROM qraw),
sims AS (SELECT q.qid, p.content_id, sum(q.w * p.weight) AS sim
         FROM qvec q JOIN postings p ON q.term_id = p.term_id GROUP BY q.qid, p.content_id)"""

_HIT_SELECT = """SELECT r.qid AS query_id, CAST(r.rank AS INTEGER) AS rank, r.content_id,
       round(r.sim, 4) AS similarity, j.post_text, j.ocr_text, j.image_type, j.visual_risk_signal,
       j.risk_label, j.risk_score, strftime(j.timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, j.category
FROM ranked r JOIN joined j ON r.content_id = j.content_id WHERE r.rank <= r.k"""

_RANKED = """ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(sim, 9) DESC, content_id)
                  AS rank FROM scored)"""

SEARCH_POSTS_SQL = f"""WITH {TERMS_CTE},
req AS (SELECT DISTINCT * FROM search_requests),
qsrc AS (SELECT query_id AS qid, query AS qtext FROM req),
{_QVEC_CTE},
spec AS (SELECT query_id AS qid, CASE WHEN top_k IS NULL OR top_k = 0 THEN 5 ELSE top_k END AS k
         FROM req WHERE top_k IS NULL OR top_k >= 0),
scored AS (SELECT s.qid, s.k, j.content_id, coalesce(x.sim, 0) AS sim
           FROM spec s CROSS JOIN joined j
           LEFT JOIN sims x ON x.qid = s.qid AND x.content_id = j.content_id),
{_RANKED}
{_HIT_SELECT}"""

_BOUNDS = r"""bounds AS (
  SELECT query_id AS qid, top_k, date_from, date_to,
         CASE WHEN top_k IS NULL OR top_k = 0 THEN 5 ELSE top_k END AS k,
         CASE WHEN risk_label IS NOT NULL AND risk_label <> '' THEN risk_label END AS label,
         CASE WHEN regexp_matches(date_from, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date_from, '%Y-%m-%d')
              WHEN regexp_matches(date_from, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(replace(date_from, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS lo,
         CASE WHEN regexp_matches(date_to, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date_to, '%Y-%m-%d')
              WHEN regexp_matches(date_to, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(replace(date_to, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS hi,
         regexp_matches(coalesce(date_to, ''), '^\d{4}-\d{2}-\d{2}$') AS hi_is_date
  FROM req),
spec AS (SELECT * FROM bounds
         WHERE (top_k IS NULL OR top_k >= 0) AND (date_from IS NULL OR lo IS NOT NULL)
           AND (date_to IS NULL OR hi IS NOT NULL))"""

FILTERED_SEARCH_SQL = f"""WITH {TERMS_CTE},
req AS (SELECT DISTINCT * FROM search_requests),
qsrc AS (SELECT query_id AS qid, query AS qtext FROM req),
{_QVEC_CTE},
{_BOUNDS},
scored AS (SELECT s.qid, s.k, j.content_id, coalesce(x.sim, 0) AS sim
           FROM spec s JOIN joined j
             ON (s.label IS NULL OR j.risk_label = s.label)
            AND (s.lo IS NULL OR j.timestamp >= s.lo)
            AND (s.hi IS NULL OR (CASE WHEN s.hi_is_date THEN j.timestamp < s.hi
                                       ELSE j.timestamp <= s.hi END))
           LEFT JOIN sims x ON x.qid = s.qid AND x.content_id = j.content_id),
{_RANKED}
{_HIT_SELECT}"""

def _fitted_before(cutoff: str) -> str:
    """The term tables with a vocabulary fitted on the posts that arrived before ``cutoff``."""
    early = CONTENT_SQL.replace("FROM posts", f"FROM (SELECT * FROM posts WHERE ingested_at < TIMESTAMP '{cutoff}')")
    texts = TERMS_CTE[TERMS_CTE.index("ctext AS"):TERMS_CTE.index("ndocs AS")]
    for name in ("ctext", "toks", "terms", "term_counts", "content"):
        texts = re.sub(rf"\b(FROM )?{name}( AS \(|$|\n|  ?GROUP)", rf"\1early_{name}\2", texts)
    return (TERMS_CTE.replace("ndocs AS (SELECT count(*) AS n FROM content)",
                              f"early_content AS ({early}),\n{texts}ndocs AS (SELECT count(*) AS n FROM early_content)")
            .replace("FROM term_counts GROUP BY term HAVING", "FROM early_term_counts GROUP BY term HAVING"))


SEARCH_SAVED_INDEX_SQL = FILTERED_SEARCH_SQL.replace(TERMS_CTE, _fitted_before("2026-10-01 00:00:00"))

_CASES = """cases AS (SELECT c.* FROM content c
          WHERE c.content_id IN (SELECT content_id FROM moderation_requests))"""

SIMILAR_CASES_SQL = f"""WITH {TERMS_CTE},
{_CASES},
qsrc AS (SELECT content_id AS qid,
                concat_ws(chr(10), post_text, ocr_text, image_type, visual_risk_signal) AS qtext
         FROM cases),
{_QVEC_CTE},
scored AS (SELECT c.content_id AS qid, 5 AS k, j.content_id, coalesce(x.sim, 0) AS sim
           FROM cases c JOIN joined j ON j.content_id <> c.content_id
           LEFT JOIN sims x ON x.qid = c.content_id AND x.content_id = j.content_id),
{_RANKED}
SELECT r.qid AS case_id, CAST(r.rank AS INTEGER) AS rank, r.content_id, round(r.sim, 4) AS similarity,
       j.risk_label, j.risk_score, strftime(j.timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, j.category
FROM ranked r JOIN joined j ON r.content_id = j.content_id WHERE r.rank <= r.k"""

_NEIGHBOURS = f"""{TERMS_CTE},
{_CASES},
sims AS (SELECT q.content_id AS qid, p.content_id, sum(q.weight * p.weight) AS sim
         FROM postings q JOIN postings p ON q.term_id = p.term_id
         WHERE q.content_id IN (SELECT content_id FROM cases)
         GROUP BY q.content_id, p.content_id),
scored AS (SELECT c.content_id AS qid, 5 AS k, j.content_id, coalesce(x.sim, 0) AS sim
           FROM cases c JOIN content j ON j.content_id <> c.content_id
           LEFT JOIN sims x ON x.qid = c.content_id AND x.content_id = j.content_id),
{_RANKED}"""

NEAREST_NEIGHBOURS_SQL = f"""WITH {_NEIGHBOURS}
SELECT qid AS query_id, CAST(rank AS INTEGER) AS rank, content_id, round(sim, 4) AS similarity
FROM ranked WHERE rank <= k"""

LABEL_RECALL_AT_K_SQL = f"""WITH {_NEIGHBOURS},
per_query AS (
  SELECT c.content_id, max(CASE WHEN n.manual_label = c.manual_label THEN 1 ELSE 0 END) AS hit
  FROM cases c LEFT JOIN (SELECT r.qid, j.manual_label FROM ranked r JOIN content j
                          ON r.content_id = j.content_id WHERE r.rank <= r.k) n
    ON n.qid = c.content_id
  GROUP BY c.content_id)
SELECT CAST(count(*) AS BIGINT) AS queries, coalesce(avg(hit), 0.0) AS label_recall_at_k FROM per_query"""
