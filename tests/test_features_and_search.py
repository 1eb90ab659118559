"""TF-IDF golden case, search ranking and padding, and window tiling properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.operators.retrieval import approximate_top_k, packed, top_k_search, window_pieces

TEXTS = [("1", "Cheap watch, cheap bag"), ("2", "cheap watch sale"), ("3", "Cheap garden sale"),
         ("4", "a garden café"), ("5", "x")]


def _index(spark):
    docs = spark.createDataFrame(TEXTS, "content_id string, text string")
    counts = features.text_terms(docs, "content_id", F.col("text"))
    vocab = features.fit_vocabulary(counts, len(TEXTS))
    postings = features.weigh_terms(counts, vocab, "content_id")
    cands = docs.select("content_id", F.lit("safe").alias("risk_label"),
                        F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"))
    return vocab, postings, cands


def _spec(spark, rows):
    return spark.createDataFrame(rows, "qid long, k int, label string, lo long, hi long, exclude string")


def test_golden_vocabulary_and_weights(spark):
    vocab, postings, _ = _index(spark)
    v = {r.term: (r.term_id, round(r.idf, 6)) for r in vocab.collect()}
    assert v == {"cheap": (0, 1.405465), "cheap watch": (1, 1.693147), "garden": (2, 1.693147),
                 "sale": (3, 1.693147), "watch": (4, 1.693147)}
    w = {(r.content_id, r.term_id): round(r.weight, 4) for r in postings.collect()}
    assert w[("1", 0)] == 0.7612 and w[("1", 4)] == 0.4585 and w[("1", 1)] == 0.4585
    assert w[("2", 0)] == 0.4322 and w[("3", 2)] == 0.6098 and w[("4", 2)] == 1.0
    assert not any(k[0] == "5" for k in w)
    norms = postings.groupBy("content_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-12 for r in norms)


def test_golden_search_order_with_zero_padding(spark):
    vocab, postings, cands = _index(spark)
    q = spark.createDataFrame([(1, "cheap watch"), (2, "zzz unknown")], "qid long, text string")
    qv = features.text_vectors(q, "qid", F.col("text"), vocab)
    specs = _spec(spark, [(1, 5, None, None, None, None), (2, 3, None, None, None, None)])
    hits = top_k_search(qv, specs, packed(postings), cands).collect()
    first = [(r.content_id, r.similarity) for r in sorted(hits, key=lambda r: r.rank) if r.qid == 1]
    assert first == [("1", 0.9446), ("2", 0.8538), ("3", 0.2562), ("4", 0.0), ("5", 0.0)]
    second = [(r.rank, r.content_id, r.similarity) for r in sorted(hits, key=lambda r: r.rank) if r.qid == 2]
    assert second == [(1, "1", 0.0), (2, "2", 0.0), (3, "3", 0.0)]


def test_top_k_is_a_prefix_of_top_k_plus_one(spark):
    vocab, postings, cands = _index(spark)
    q = spark.createDataFrame([(1, "garden sale")], "qid long, text string")
    qv = features.text_vectors(q, "qid", F.col("text"), vocab)
    lists = []
    for k in (2, 3, 4):
        hits = top_k_search(qv, _spec(spark, [(1, k, None, None, None, None)]), packed(postings), cands).collect()
        lists.append([r.content_id for r in sorted(hits, key=lambda r: r.rank)])
    assert lists[0] == lists[1][:2] and lists[1] == lists[2][:3]


def test_excluded_post_and_identical_copies(spark):
    docs = spark.createDataFrame([("a", "same text here"), ("b", "same text here"), ("c", "other words")],
                                 "content_id string, text string")
    counts = features.text_terms(docs, "content_id", F.col("text"))
    vocab = features.fit_vocabulary(counts, 3, min_df=1)
    postings = features.weigh_terms(counts, vocab, "content_id")
    cands = docs.select("content_id", F.lit("x").alias("risk_label"),
                        F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"))
    qv = postings.where("content_id = 'a'").select(F.lit(1).cast("long").alias("qid"), "term_id", "weight")
    hits = top_k_search(qv, _spec(spark, [(1, 5, None, None, None, "a")]), packed(postings), cands).collect()
    ranked = [(r.content_id, r.similarity) for r in sorted(hits, key=lambda r: r.rank)]
    assert ranked == [("b", 1.0), ("c", 0.0)]


def test_filters_restrict_candidates_before_the_cut(spark):
    docs = spark.createDataFrame(
        [("a", "watch", "spam", dt.datetime(2024, 1, 5, 0, 0, 0)),
         ("b", "watch", "safe", dt.datetime(2024, 1, 4, 12, 0, 0)),
         ("c", "cheap", "spam", dt.datetime(2024, 1, 4, 13, 0, 0)),
         ("d", "watch", "spam", dt.datetime(2024, 1, 3, 13, 0, 0))],
        "content_id string, text string, risk_label string, timestamp timestamp")
    counts = features.text_terms(docs, "content_id", F.col("text"))
    vocab = features.fit_vocabulary(counts, 4, min_df=1)
    postings = features.weigh_terms(counts, vocab, "content_id")
    q = spark.createDataFrame([(1, "watch")], "qid long, text string")
    qv = features.text_vectors(q, "qid", F.col("text"), vocab)
    lo = int(dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc).timestamp())
    hi = int(dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc).timestamp())
    hits = top_k_search(qv, _spec(spark, [(1, 5, "spam", lo, hi, None)]), packed(postings), docs).collect()
    assert [(r.content_id, r.similarity) for r in hits] == [("c", 0.0)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(0, 3 * 10 ** 6)), min_size=1, max_size=8))
def test_window_pieces_tile_the_window_exactly(spark, windows):
    rows = [(lo, lo + span) for lo, span in windows]
    df = spark.createDataFrame(rows, "lo long, hi long")
    for r in df.select("lo", "hi", window_pieces(F.col("lo"), F.col("hi")).alias("p")).collect():
        pieces = sorted((p.bucket, p.bucket + p.level) for p in r.p)
        assert all(p.bucket % p.level == 0 for p in r.p)
        covered = r.lo
        for start, end in pieces:
            assert start == covered
            covered = end
        assert covered == r.hi or (r.lo == r.hi and not pieces)


def test_search_by_blocks_and_by_all_terms_return_the_same_hits(spark, monkeypatch):
    from conftest import data_dir
    from riskloom.operators import scan
    from riskloom.plans import retrieval as jobs

    root = data_dir("sf0.001")
    index = jobs.load_index(spark, root)
    requests = jobs.search_requests(spark, root)
    specs = jobs.request_specs(requests, True).where(F.col("reason").isNull())
    qvecs = features.text_vectors(requests.withColumnRenamed("query_id", "qid"), "qid", F.col("query"),
                                  index.vocab)
    hits = lambda rows: sorted((r.qid, r.rank, r.content_id, r.similarity) for r in rows.collect())
    joined = hits(approximate_top_k(qvecs, specs, index.postings, index.snapshot.joined, cover=1.0))
    whole = hits(top_k_search(qvecs, specs, index.stored.vectors, index.snapshot.joined))
    monkeypatch.setattr(scan, "POSTS", 300)
    monkeypatch.setattr(scan, "QUERIES", 7)
    cut = hits(top_k_search(qvecs, specs, index.stored.vectors, index.snapshot.joined))
    assert joined and joined == whole == cut


def test_chunks_that_cannot_reach_the_top_are_skipped_without_loss(monkeypatch):
    import numpy as np
    import pyarrow as pa
    from riskloom.operators import scan

    rng = np.random.default_rng(2)

    def vectors(n):
        terms = [np.sort(rng.choice(60, rng.integers(0, 9), replace=False)).astype(np.int32) for _ in range(n)]
        return terms, [np.round(rng.random(len(t)), 2) / 3 for t in terms]

    (pt, pw), (qt, qw) = vectors(400), vectors(30)
    ids = [f"c{i:03d}" for i in rng.permutation(400)]
    posts = pa.table({"content_id": ids, "risk_label": ["a"] * 400, "t": [None] * 400, "terms": pt, "weights": pw})
    none = pa.nulls(30)
    k = rng.integers(1, 9, 30)
    queries = pa.table({"qid": np.arange(30), "k": k, "label": none, "lo": none, "hi": none, "terms": qt, "weights": qw,
                        "exclude": [ids[0]] * 30})
    monkeypatch.setattr(scan, "CELLS", 600)
    got = scan.best_of_part(posts, queries).to_pylist()
    for q in range(30):
        scores = {i: sum(w * dict(zip(qt[q], qw[q])).get(t, 0) for t, w in zip(*v)) for i, *v in zip(ids, pt, pw) if i != ids[0]}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k[q]]
        assert sorted(best) == sorted(r["content_id"] for r in got if r["qid"] == q)


def test_a_task_scores_full_vectors_in_memory_bounded_by_its_tile(monkeypatch):
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    from riskloom.operators import scan

    n, terms = 1500, 60  # every post has every term, as with the field names in indexed texts
    rng = np.random.default_rng(3)
    weights = rng.random((n, terms)) / terms
    none = pa.nulls(n)
    vectors = {"terms": pa.array([np.arange(terms, dtype=np.int32)] * n), "weights": pa.array(list(weights))}
    posts = pa.table({"content_id": [f"c{i:04d}" for i in range(n)], "risk_label": none, "t": none, **vectors})
    queries = pa.table({"qid": np.arange(n), "k": np.ones(n, int), "label": none, "lo": none, "hi": none, "exclude": none, **vectors})
    monkeypatch.setattr(scan, "CELLS", 500_000)
    tracemalloc.start()
    got = scan.best_of_part(posts, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    best = {r["qid"]: int(r["content_id"][1:]) for r in got.to_pylist()}
    assert [best[q] for q in range(n)] == (weights @ weights.T).argmax(axis=1).tolist()
    assert peak < 8 * terms * scan.CELLS  # less than a number for each term that a pair shares


def test_vectors_are_searched_by_asked_terms_only(spark):
    from riskloom.operators.retrieval import asked_terms

    vectors = spark.createDataFrame([("a", [0, 2, 5], [0.1, 0.2, 0.3]), ("b", [1, 9], [0.4, 0.5]), ("c", [], [])],
                                    "content_id string, terms array<int>, weights array<double>")
    queries = spark.createDataFrame([(1, 2, 1.0), (2, 5, 1.0), (2, 7, 1.0)], "qid long, term_id int, weight double")
    got = {r.content_id: (r.terms, r.weights) for r in asked_terms(vectors, queries).collect()}
    assert got == {"a": ([2, 5], [0.2, 0.3]), "b": ([], []), "c": ([], [])}
    assert all(r.terms == [] for r in asked_terms(vectors, queries.limit(0)).collect())


def test_posts_meet_their_vectors_in_their_part(spark):
    from riskloom.operators.scan import block_top_k

    posts = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("c", "x", None)], "content_id string, risk_label string, t long")
    vectors = spark.createDataFrame([("gone", [1], [1.0]), ("c", [1, 2], [0.6, 0.8]), ("a", [2], [1.0])],
                                    "content_id string, terms array<int>, weights array<double>")
    queries = spark.createDataFrame([(7, 9, None, None, None, None, [2], [1.0])],
                                    "qid long, k int, label string, lo long, hi long, exclude string, terms array<int>, weights array<double>")
    found = block_top_k(queries, posts, vectors, 1, 3)
    assert {(r.content_id, r.similarity) for r in found.collect()} == {("a", 1.0), ("b", 0.0), ("c", 0.8)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()  # vectors are shuffled once


def test_posts_are_sent_once_for_many_queries():
    from riskloom.operators.scan import cuts

    assert cuts(30_000, 11_000_000, 12)[0] == 1
    assert cuts(300, 100_000, 12) == (1, 12)
    blocks, parts = cuts(450_000, 200_000, 12)
    assert blocks * 200_000 + parts * 450_000 < 8 * (450_000 + 200_000)


def test_index_takes_in_posts_in_one_step_or_several(spark, tmp_path, monkeypatch):
    from conftest import data_dir
    from riskloom.plans import search_index
    from riskloom.sources.ingest import clean_posts
    from riskloom.sources.tables import scan_table

    posts = scan_table(spark, data_dir("sf0.001"), "posts")
    until = lambda day: clean_posts(posts.where(F.col("ingested_at") < F.lit(day).cast("timestamp")))
    rows = lambda path: sorted((r.content_id, r.ingested_at, tuple(r.terms), tuple(round(w, 9) for w in r.weights))
                               for r in search_index.open_index(spark, path).vectors.collect())
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    monkeypatch.setattr(search_index, "MOST_SEGMENTS", 2)
    for path, days in ((one, ["2027-01-01"]), (many, ["2026-09-20", "2026-10-05", "2026-10-05", "2027-01-01"])):
        search_index.create_index(until("2026-09-10"), path)
        for day in days:
            search_index.update_index(until(day), path)
    assert rows(one) == rows(many) and len(rows(one)) == until("2027-01-01").count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    before = rows(one)
    changed = until("2027-01-01").withColumn("ingested_at", F.expr("ingested_at + interval 1 day")).limit(5)
    with monkeypatch.context() as patched:
        patched.setattr(search_index, "publish", stop)
        try:
            search_index.update_index(changed, one)
        except RuntimeError:
            pass
    assert rows(one) == before
    search_index.update_index(changed, one)
    assert len(rows(one)) == len(before) and rows(one) != before


def test_approx_search_keeps_nine_tenths_of_exact_hits(spark):
    from collections import Counter, defaultdict

    from conftest import data_dir
    from riskloom.plans import retrieval as jobs

    root = data_dir("sf0.001")
    exact = jobs.filtered_search(spark, root).select("query_id", "content_id", "similarity").collect()
    approx = jobs.approx_search(spark, root).select("query_id", "content_id", "similarity").collect()
    kth = {}
    for r in exact:
        kth[r.query_id] = min(kth.get(r.query_id, 2.0), r.similarity)
    need = Counter(r.query_id for r in exact)
    assert Counter(r.query_id for r in approx) == need
    hits = Counter(r.query_id for r in approx if r.similarity >= kth[r.query_id])
    assert sum(min(need[q], hits[q]) for q in need) >= 0.9 * sum(need.values())

    # Every reported similarity, zeros included, against a product of the whole vectors.
    index = jobs.load_index(spark, root)
    requests = jobs.search_requests(spark, root).withColumnRenamed("query_id", "qid")
    posts, queries = defaultdict(dict), defaultdict(dict)
    for r in index.postings.collect():
        posts[r.content_id][r.term_id] = r.weight
    for r in features.text_vectors(requests, "qid", F.col("query"), index.vocab).collect():
        queries[r.qid][r.term_id] = r.weight
    for r in approx:
        true = sum(w * posts[r.content_id].get(t, 0.0) for t, w in queries[r.query_id].items())
        assert abs(r.similarity - true) < 6e-5


def test_leading_terms_cover_the_share(spark):
    from riskloom.operators.retrieval import leading_terms

    rows = [(1, 1, 0.9), (1, 2, 0.3), (1, 3, 0.316), (2, 1, 0.7071), (2, 2, 0.7071), (3, 9, 1.0)]
    got = leading_terms(spark.createDataFrame(rows, "qid long, term_id int, weight double"), 0.7).collect()
    assert sorted((r.qid, r.term_id) for r in got) == [(1, 1), (2, 1), (2, 2), (3, 9)]


def test_terms_are_counted_within_each_row(spark):
    content = spark.createDataFrame([("a", "Tea tea  tea pot", "tea"), ("b", "x", None), ("c", None, None)], "content_id string, post_text string, ocr_text string") \
        .selectExpr("*", "'tea' category", "string(null) image_type", "'' visual_risk_signal")
    counts = features.term_counts(content)
    expected = features.text_terms(features.combined_texts(content), "content_id", F.col("combined_text"))
    rows = lambda df: sorted((r.content_id, r.term, r.tf) for r in df.collect())
    assert rows(counts) == rows(expected) and ("a", "tea tea", 2) in rows(counts)
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_is_fitted_without_sorting_the_terms_of_posts(spark):
    content = spark.createDataFrame([("a", "tea tea  tea pot"), ("b", "pot tea"), ("c", None), ("d", "")], "content_id string, post_text string") \
        .selectExpr("*", "'tea' ocr_text", "'' category", "string(null) image_type", "'' visual_risk_signal")
    uses = features.term_uses(content)
    rows = lambda counts: sorted(tuple(r) for r in features.document_stats(counts, 1).collect())
    assert rows(uses) == rows(features.term_counts(content)) and ("tea tea", 1, 2) in rows(uses)
    assert "sort_array" not in uses._jdf.queryExecution().optimizedPlan().toString()


def test_idf_weights_shuffle_terms_but_no_pairs_of_post_and_term(spark):
    content = spark.createDataFrame([("a", "tea pot")], "content_id string, post_text string") \
        .selectExpr("*", "'' ocr_text", "'' category", "'' image_type", "'' visual_risk_signal")
    plan = features.idf_weights(features.term_uses(content), 1)._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert [k.split("#")[0] for k in keys] == ["term"]


def test_stored_vectors_equal_weighed_terms_and_need_no_shuffle(spark):
    from riskloom.operators.retrieval import postings_of
    from riskloom.plans.search_index import post_vectors

    content = spark.createDataFrame([("a", "tea pot"), ("b", "tea cup"), ("c", "")], "content_id string, post_text string") \
        .selectExpr("*", "'' ocr_text", "'' category", "'' image_type", "'' visual_risk_signal", "now() ingested_at")
    counts = features.term_counts(content)
    vocab, _ = features.fitted_vocabulary(counts, content, min_df=1)
    vectors = post_vectors(content, vocab)
    rows = lambda df: sorted((r.content_id, r.term_id, round(r.weight, 12)) for r in df.collect())
    assert rows(postings_of(vectors)) == rows(features.weigh_terms(counts, vocab, "content_id"))
    plan = vectors._jdf.queryExecution().optimizedPlan().toString()
    assert not any(x in plan for x in ("Join", "Aggregate", "Window"))
    assert post_vectors(content, vocab.limit(0)).where("size(terms) = 0").count() == 3


def test_index_stores_counts_and_gives_weights(spark, tmp_path):
    """A weight takes eight bytes for each term of each post; its count takes a few bits."""
    from riskloom.operators.retrieval import postings_of
    from riskloom.plans.search_index import create_index, open_index

    content = spark.createDataFrame([("a", "tea tea pot"), ("b", "tea cup tea cup"), ("c", "")], "content_id string, post_text string") \
        .selectExpr("*", "'' ocr_text", "'' category", "'' image_type", "'' visual_risk_signal", "timestamp'2026-01-01' ingested_at")
    create_index(content, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/version-*/vectors")
    assert dict(stored.dtypes) == {"content_id": "string", "ingested_at": "timestamp", "terms": "array<int>", "counts": "array<int>"}
    index = open_index(spark, str(tmp_path))
    rows = lambda df: sorted((r.content_id, r.term_id, round(r.weight, 12)) for r in df.collect())
    assert rows(postings_of(index.vectors)) == rows(features.weigh_terms(features.term_counts(content), index.vocab, "content_id"))


def test_approximate_search_pairs_no_posts_with_requests_by_their_terms(spark):
    """A word that all posts and all requests have would make a row for each pair of them."""
    posts = [(f"p{i}", 0, 0.6) for i in range(40)] + [(f"p{i}", 1 + i % 4, 0.8) for i in range(40)]
    postings = spark.createDataFrame(posts, "content_id string, term_id int, weight double")
    candidates = postings.select("content_id", F.lit("spam").alias("risk_label"), F.lit("2026-01-01").cast("timestamp").alias("timestamp")).distinct()
    asked = spark.createDataFrame([(q, t, w) for q in range(3) for t, w in ((0, 0.6), (1 + q, 0.8))], "qid long, term_id int, weight double")
    specs = spark.createDataFrame([(q, 2, None, None, None, "p0") for q in range(3)], "qid long, k int, label string, lo long, hi long, exclude string")
    found = approximate_top_k(asked, specs, postings, candidates, 0.9)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "term_id" in line]
    assert sorted((r.qid, r.rank, r.content_id, r.similarity) for r in found.collect()) == [
        (0, 1, "p12", 1.0), (0, 2, "p16", 1.0), (1, 1, "p1", 1.0), (1, 2, "p13", 1.0), (2, 1, "p10", 1.0), (2, 2, "p14", 1.0)]
