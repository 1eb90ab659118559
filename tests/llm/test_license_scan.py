"""License names, notices and texts in small documents."""

from __future__ import annotations

import random
import re

from riskloom.llm.license_scan import NAMES, PASSAGES, Template, license_report, license_spans


def test_names_equal_a_search_word_by_word(spark):
    rng = random.Random(3)
    parts = ["MIT", "License", "apache", "cc", "by", "GNU", "general", "public", "license", "é", "x9", "- ", "\n", "mit-license"]
    texts = {i: rng.choice([" ", ", "]).join(rng.choices(parts, k=rng.randrange(60))) for i in range(300)}

    def by_hand(text: str) -> tuple:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        found = [(i, t.label) for t in NAMES for i in range(len(words)) if words[i:i + len(t.text.split())] == t.text.split()]
        return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                ",".join(sorted({label for _, label in found})))

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: tuple(r[1:6]) for r in license_report(docs).collect()} == {i: by_hand(t) for i, t in texts.items()}


def test_quoted_texts_survive_small_changes(spark):
    grant = next(t.text for t in PASSAGES if t.label == "mit")
    changed = "Intro. " + grant.replace("to any person", "to every single person")
    docs = spark.createDataFrame([
        (1, changed), (2, grant[:60]), (3, "Licensed under the Apache License, Version 2.0."), (4, "licensed under the Apache License, version 1.1"),
        (5, None), (6, ""), (None, "MIT license"), (3, "Licensed under the Apache License, Version 2.0."), (7, "word " * 50_000 + "cc by")],
        "doc_id long, text string")
    got = [(r.doc_id, r.labels, r.n_base) for r in license_report(docs).collect()]
    named = {i: (labels, n) for i, labels, n in got if i in range(10)}
    assert len(got) == 9
    assert named == {1: ("mit", 0), 2: ("", 0), 3: ("apache,apache-2.0", 1), 4: ("apache", 1), 5: ("", 0), 6: ("", 0), 7: ("cc-by", 1)}
    assert [(labels, n) for i, labels, n in got if i not in range(10)] == [("mit", 1)]
    assert license_report(docs.limit(0)).count() == 0


def test_spans_of_own_templates(spark):
    docs = spark.createDataFrame([(1, "a b x c d e f g", "clash")], "doc_id long, text string, label string")
    found = license_spans(docs, [Template("own", "a b", "name"), Template("most", "x c d e f h", "text")], least=0.6)
    assert sorted((r.label, r.start, r.stop, round(r.share, 2)) for r in found.collect()) == [("most", 2, 7, 0.67), ("own", 0, 2, 1.0)]
