"""The forest that proposes near duplicates, on texts made up for the tests."""

from __future__ import annotations

import random

from riskloom.llm.near_duplicates import cells, near_duplicate_classes


def test_pairs_just_above_the_limit_are_found(spark):
    rng, rows = random.Random(5), []
    for i in range(300):
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(115)]
        rows += [(2 * i, " ".join(words[:104])), (2 * i + 1, " ".join(words[:93] + words[104:]))]  # 89 of 111 runs are shared
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["class_key"] for r in near_duplicate_classes(docs).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(300)) >= 0.97 * 300
    assert all(c in (d, d - d % 2) for d, c in found.items())


def test_nodes_of_one_family_stay_closed(spark):
    members = spark.createDataFrame([(1, 10, 10, "a"), (1, 11, 10, "b"), (2, 10, 10, "a"), (2, 12, 12, "c"), (3, 13, 13, "d")],
                                    "node long, text_hash long, root long, signature string")
    met = cells(members, "node", "root", 100)
    assert met.columns == ["cell", "text_hash", "block", "alone", "signature"]
    assert {(r["text_hash"], r["signature"]) for r in met.collect()} == {(10, "a"), (12, "c")}
