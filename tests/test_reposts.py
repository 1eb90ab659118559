"""Campaigns of nearly equal posts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.operators import reposts


def by_hand(texts: dict[str, str], least: float) -> dict[str, str]:
    words = {i: frozenset(re.findall(r"\w{2,}", t.lower())) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and words[a] and words[b] and len(words[a] & words[b]) >= least * len(words[a] | words[b]) - 1e-9:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {i: find(i) for i in texts}
    return {i: r for i, r in found.items() if list(found.values()).count(r) > 1}


@pytest.mark.parametrize("least", [0.9, 0.6])
@pytest.mark.parametrize("block", [5, 1024])
def test_campaigns_equal_a_comparison_of_all_pairs(spark, monkeypatch, least, block):
    """Made-up posts: random texts of 1 to 60 words, each changed a little several times."""
    monkeypatch.setattr(reposts, "BLOCK", block)
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        text = rng.sample(vocabulary, rng.choice([1, 3, 9, 10, 19, 20, 38, 60]))
        for _ in range(rng.randrange(8)):
            texts.append(" ".join(text).upper() if rng.random() < 0.3 else ", ".join(rng.sample(text, len(text))) + "!")
            for _ in range(rng.randrange(3)):
                text = text + [rng.choice(vocabulary)] if rng.random() < 0.5 else text[1:] or text
    # Exactly 0.9: 18 shared words of 20, and 9 of 10.
    shared = [f"pair{i}" for i in range(20)]
    texts += [" ".join(shared[:19]), " ".join(shared[1:20]), " ".join(shared[:9]), " ".join(shared[:10]), "", "!", None] + ["same text again"] * 50
    ids = dict(zip((f"c{i:04d}" for i in rng.sample(range(5000), len(texts))), texts))
    content = spark.createDataFrame(list(ids.items()), "content_id string, post_text string")
    got = {r.content_id: r.campaign_id for r in reposts.campaign_members(content, least).collect()}
    assert got == by_hand({i: t or "" for i, t in ids.items()}, least)
