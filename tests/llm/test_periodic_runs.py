"""Periodic runs against a search that tries every period."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.periodic_runs import coded, collapse_runs, periodic_runs


def by_hand(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=18), st.integers(1, 4)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=3))
def test_runs_equal_a_search_of_every_period(texts):
    words = [[b"%d" % w for part, n in text for w in part * n] for text in texts]
    codes, behind = coded(words)
    got = sorted(zip(*(c.tolist() for c in periodic_runs(codes)))) if len(codes) else []
    starts = [0, *behind.tolist()]
    assert got == sorted((s + at, n, p) for text, at in zip(words, starts) for s, n, p in by_hand(text))


def test_runs_are_cut_to_one_period(spark):
    texts = {1: "start " + "a b c " * 4 + "end", 2: "x " * 11, 3: "x\t" * 12, 4: None, 5: "", 6: " \n ", 7: "Ω\x0b" * 30000 + "ω"}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()] + [(1, texts[1], "kept")], "doc_id long, text string, runs string")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed", "n_words"]
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in got.collect()}
    assert got.count() == 8
    assert found == {1: ([(1, 12, 3)], "start a b c end", 14), 2: ([], " ".join("x" * 11), 11), 3: ([(0, 12, 1)], "x", 12),
                     4: ([], "", 0), 5: ([], "", 0), 6: ([], "", 0), 7: ([(0, 30000, 1)], "Ω ω", 30001)}
    assert collapse_runs(docs.limit(0)).count() == 0
