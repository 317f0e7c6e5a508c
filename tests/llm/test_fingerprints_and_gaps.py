"""Fingerprint groups against all pairs, and texts with moved middles against plain slicing."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from taskpulse.llm import fill_in_middle, simhash_join


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(prints, bits=4):
    """The smallest id that each id reaches over links of up to ``bits`` bits."""
    group = {k: k for k in prints}
    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"Wörd{k}" for k in range(400)]
    bases = [rng.choices(vocabulary, k=n) for n in (3, 60, 200, 400)]
    docs = [(0, None), (1, ""), (2, " \t"), (3, "one two"), (4, "ONE  two"), (5, "a b c"), (6, "x " * 40_000)]
    for k in range(7, 400):
        words = list(rng.choice(bases)) if rng.random() < 0.7 else rng.choices(vocabulary, k=50)
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((k, " ".join(words)))
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, print int")
    found = {r.id: (r.print % 2**64, r.component_id) for r in simhash_join.near_fingerprints(frame).collect()}
    prints = {k: plain_fingerprint(t) for k, t in docs}
    group = all_pairs(prints)
    assert found == {k: (prints[k], group[k]) for k in prints}
    assert len(set(group.values())) < len(set(prints.values())) < len(docs)


@pytest.mark.parametrize("bits, part_rows", [(1, 1 << 20), (4, 1 << 20), (4, 16), (7, 40)])
def test_links_of_planted_fingerprints(spark, monkeypatch, bits, part_rows):
    rng = random.Random(bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {}
    for k in range(300):
        prints[k] = rng.choice(centres)
        for place in rng.sample(range(64), rng.randint(0, 9)):
            prints[k] ^= 1 << place
    frame = spark.createDataFrame([(k, str(p)) for k, p in prints.items()], "doc_id long, text string")
    between = simhash_join.links_between
    monkeypatch.setattr(simhash_join, "links_between", lambda grouped, bits: between(grouped, bits, part_rows))
    # The texts here are the fingerprints themselves.
    monkeypatch.setattr(simhash_join, "fingerprints", lambda texts, size: texts.select(
        "id", F.expr("cast(cast(text AS decimal(20)) - if(cast(text AS decimal(20)) >= 9223372036854775808, "
                     "18446744073709551616, 0) AS long) AS print")))
    assert {r.id: r.component_id for r in simhash_join.near_fingerprints(frame, bits=bits).collect()} == all_pairs(prints, bits)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "other words stand here now")], "doc_id long, text string")
    found = sorted(((r.id, r.component_id) for r in simhash_join.near_fingerprints(docs).collect()), key=str)
    assert found == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash_join.near_fingerprints(docs.limit(0)).count() == 0


def plain_gap(text, key, seed=7):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_equal_plain_slices(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\r\nb c\u0085d\n", "holds <S> itself\nx", "<", "<\n<P\n>", "é" * 5000 + "\n" + "😀" * 5000]
    texts += ["".join(rng.choices(["word ", "\n", "ß", "語", "😀", "x" * 700], k=rng.randint(1, 300))) for _ in range(300)]
    texts.append("".join(rng.choices(["line of text\n", "\n", "語" * 300], k=20_000)))
    docs = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, key string")
    found = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored())
    for row in found.collect():
        text = texts[row.key] or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_gap(text, row.key)
        assert row.restored == text
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_ends_of_all_units_with_small_blocks():
    text = "ab\n\n語\nlonger line here\n\nlast".encode()
    lines = re.findall(rb"[^\n]*\n|[^\n]+", text)
    for size in (1, 2, 3, 7, 100):
        index = fill_in_middle.UnitIndex(text, size)
        assert index.n_units == len(lines)
        for k in range(len(lines) + 1):
            before = b"".join(lines[:k])
            assert index.end_of(k) == (len(before), len(before.decode()))


def test_share_of_texts_that_are_cut(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    cuts = fill_in_middle.Cuts(seed=1, percent_cut=40, percent_suffix_first=25)
    counts = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(docs, cuts=cuts).groupBy("form").count().collect()}
    assert abs(counts["plain"] - 1200) < 100 and abs(counts["spm"] - 200) < 60
