"""Source mixes, nearest vectors and quoted threads."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpulse.llm import nearest_vectors, quoted_threads, source_mix


def test_targets_share_the_excess():
    assert source_mix.source_targets([100, 10, 10], [3, 1, 2], 1.5, 2.0) == pytest.approx([140, 20, 20])
    assert source_mix.source_targets([0, 50], [3, 1], 1.5, 2.0) == pytest.approx([0, 75])
    assert source_mix.source_targets([], [], 1.5, 2.0) == []


def test_leaves_of_the_splitting_tree_add_up():
    quotas, shards = [700, 3, 0, 41], 13
    leaves = [source_mix.shard_quotas(quotas, shards, k, seed=5) for k in range(shards)]
    for source, quota in enumerate(quotas):
        draws = [d for first, count in leaves for d in range(first[source], first[source] + count[source])]
        assert sorted(draws) == list(range(quota))
    sizes = [int(count.sum()) for _, count in leaves]
    assert max(sizes) - min(sizes) <= math.ceil(math.log2(shards))


@pytest.mark.parametrize("block_size", [source_mix.BLOCK_SIZE, 500])
def test_mix_meets_its_targets(spark, monkeypatch, block_size):
    monkeypatch.setattr(source_mix, "BLOCK_SIZE", block_size)
    random.seed(9)
    rows = [(k, random.choice(["a", "a", "a", "b", None]), "w " * random.randint(0, 40), k) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard long")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len(text.split())
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    drawn = [tuple(r) for r in mixed.collect()]
    for _, source, text, _ in drawn:
        taken[source] += len(text.split())
    targets = source_mix.source_targets([sizes[s] for s in ("a", "b", None)], [3, 1, 2], 1.5, 2.0)
    assert [taken[s] for s in ("a", "b", None)] == pytest.approx(targets, abs=41)
    assert max(Counter(drawn).values()) <= 2
    assert sorted(map(str, drawn)) == sorted(str(tuple(r)) for r in source_mix.mix_sources(docs.repartition(5)).collect())


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mix.mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert source_mix.mix_sources(blank).count() <= 4


def test_nearest_vectors_recall_and_ties(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.standard_normal((3000, 16))
    vectors[1000:1100] = vectors[40]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    assert set(found) == set(range(0, 3000, 20))
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:20]
        hits += len(set(best) & {k for k, _ in near})
        assert len(near) == 20 and all(score == scores[k] for k, score in near)
    assert hits >= 0.9 * 20 * len(found)
    scores = (vectors * vectors[40]).sum(axis=1)
    best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != 40][:20]
    assert [k for k, _ in found[40]] == best and set(range(1000, 1014)) < set(best)


@pytest.mark.parametrize("sigma", [0.5, 1.0])
def test_long_vectors_at_wide_angles_are_found(sigma):
    random_ = np.random.default_rng(8)
    vectors = random_.standard_normal((8000, 64))
    vectors *= random_.lognormal(0, sigma, (8000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, hits = np.arange(8000), 0
    for own, near, _ in nearest_vectors.nearest_in_shard(ids, vectors, ids[::80], vectors[::80], 20):
        best = [k for k in np.argsort(-(vectors @ vectors[own]), kind="stable") if k != own][:20]
        hits += len(set(best) & set(near.tolist()))
    assert hits >= 0.9 * 20 * 100


@pytest.mark.parametrize("n", [500, 2000])
def test_copies_leave_room_for_other_neighbours(n):
    vectors = np.random.default_rng(5).standard_normal((n, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:100] = np.repeat(vectors[:10], 10, axis=0)
    ids, hits = np.arange(n), 0
    for own, near, _ in nearest_vectors.nearest_in_shard(ids, vectors, ids[:100:10], vectors[:100:10], 20):
        best = [k for k in np.lexsort((ids, -(vectors * vectors[own]).sum(axis=1))) if k != own][:20]
        assert len(near) == 20
        hits += len(set(best) & set(near.tolist()))
    assert hits >= 0.9 * 20 * 10


def test_few_vectors_give_all_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_vectors.nearest_vectors(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_vectors.nearest_vectors(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_threads_follow_their_quotes(spark):
    # Made-up messages.
    rows = [(1, 0, "Shall we meet on Monday?", "a"), (1, 1, "Who has the key?", "b"),
            (1, 2, "> Shall we  meet on monday\nYes.", "c"), (1, 3, "> who has the key?\nI do.", "d"),
            (1, 4, ">> Shall we meet on Monday?\n> Yes.\n\nGood.", "e"), (1, 5, "> never written\nHm.", "f"),
            (2, 0, None, "g"), (2, 1, "", "h"), (2, None, "> x", "i"), (2, 2, "> Who has the key?", "j")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string, place string")
    found = quoted_threads.unquoted_threads(messages).select("row.conv_id", "place", "row.turn", "thread", "reply_to", "own_text")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, 1, 0, 0, None, "Shall we meet on Monday?"), (1, 2, 2, 0, 0, "Yes."), (1, 3, 4, 0, 2, "Good."),
        (1, 4, 1, 1, None, "Who has the key?"), (1, 5, 3, 1, 1, "I do."), (1, 6, 5, 5, None, "Hm."),
        (2, 1, None, None, None, ""), (2, 2, 0, 0, None, None), (2, 3, 1, 1, None, ""), (2, 4, 2, 2, None, "")]
    assert quoted_threads.unquoted_threads(messages.limit(0)).count() == 0


def test_quotes_that_were_wrapped_anew(spark):
    # Made-up messages; some belong to no conversation.
    said = "The boat leaves at nine on Friday, so please be at the pier by half past eight. Bring a warm coat and something to eat"
    rows = [(None, 0, said), (None, 1, "I will bring tea."),
            (None, 2, "On Monday Ann wrote:\n> The boat leaves at nine on Friday, so\n> please be at the pier by half\n> past eight.\nFine."),
            (None, 3, "Good.\nOn 3 May 2024 Bob of the boat club\n<bob@example.org> wrote:\n\n> I will bring\n> tea.\n>\n"
                      ">> Bring a warm coat\n>> and something to eat"),
            (7, 0, "Bob wrote:\nnothing."), (7, 1, "> The boat leaves at nine on Friday")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    found = quoted_threads.unquoted_threads(messages).select("row.conv_id", "row.turn", "place", "thread", "reply_to", "own_text")
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0] or 0, r[1])) == [
        (None, 0, 1, 0, None, said), (None, 1, 3, 1, None, "I will bring tea."), (None, 2, 2, 0, 0, "Fine."),
        (None, 3, 4, 1, 1, "Good."), (7, 0, 1, 0, None, "Bob wrote:\nnothing."), (7, 1, 2, 1, None, "")]


def test_document_mix_takes_what_its_shards_hold(spark, tmp_path):
    random.seed(12)
    rows = [(k, random.choice(["a", "a", "b", None]), "w " * random.randint(0, 30)) for k in range(500)] + [(7, "a", "w w")] * 2
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = source_mix.document_mix(spark, str(tmp_path)).collect()
    sizes, taken = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets = dict(zip(("a", "b", None), source_targets_of(sizes)))
    assert sorted((r.doc_id, r.size) for r in found) == sorted((k, len(text.split())) for k, _, text in rows)
    sources = {k: source for k, source, _ in rows if k != 7}
    for r in found:
        source = sources.get(r.doc_id, "a")
        assert r.taken == r.size * len(r.shards) <= 2 * r.size
        taken[source] += r.taken
        if r.doc_id != 7:
            assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source]))
    assert all(abs(taken[s] - targets[s]) <= 31 for s in targets)


def source_targets_of(sizes):
    """Three sources by weights of 3, 1 and 2: each full one is capped, its excess goes to the others."""
    names, weights = ["a", "b", None], {"a": 3, "b": 1, None: 2}
    capped = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        unit = left / max(1, sum(weights[s] for s in names if s not in capped))
        over = {s for s in names if s not in capped and unit * weights[s] > 2 * sizes[s]}
        if not over:
            return [2 * sizes[s] if s in capped else unit * weights[s] for s in names]
        capped |= over
