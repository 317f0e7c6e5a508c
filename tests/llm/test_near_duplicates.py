"""The Jaccard join against all pairs, with groups large enough to be dealt out in parts."""

import random

import pytest

from taskpulse.llm import jaccard_join
from taskpulse.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def all_pairs(docs):
    sets = {k: shingles(t) for k, t in docs}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def corpus(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=30)
    bases = [rng.choices(vocabulary, k=rng.choice([3, 6, 40, 120])) for _ in range(6)]
    docs = [(0, None), (1, ""), (2, "  "), (3, "One two"), (4, "one TWO"), (5, "word " * 3000), (6, "word " * 2999)]
    for k in range(7, n):
        words = list(rng.choice(bases)) if rng.random() < 0.7 else rng.choices(vocabulary, k=60) + passage
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((k, " ".join(words)))
    return docs


@pytest.mark.parametrize("part_docs", [jaccard_join.PART_DOCS, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, part_docs):
    monkeypatch.setattr(jaccard_join, "PART_DOCS", part_docs)
    docs = corpus(part_docs, 250)
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, id int")
    found = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame).collect()}
    assert found == all_pairs(docs)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l"
    docs = spark.createDataFrame([(3, text, "x"), (2, text.upper(), "y"), (2, text.upper(), "y"), (5, None, "z"), (None, text, "n")],
                                 "doc_id long, text string, leader string")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([(2, text.upper(), "y"), (5, None, "z"), (None, text, "n")], key=str)
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (7, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}
