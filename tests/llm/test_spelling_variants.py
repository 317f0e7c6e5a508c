"""Spelling variants against all edits of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from taskpulse.llm import spelling_variants

LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]


def plain_counts(docs, slip):
    counts = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{key}:{word}".encode())
            if slip and check % slip == 0:
                place = check % len(word)
                word = word[:place] + word[place + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def one_edit(word):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in LETTERS)
        if k < len(word):
            yield word[:k] + word[k + 1:]
            yield from (word[:k] + c + word[k + 1:] for c in LETTERS)


def plain_variants(counts, ratio=10):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = {e for e in one_edit(word) if e in counts} - {word}
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return found


def misspelled_texts():
    rng = random.Random(4)
    words = ["separate", "SEPARATE", "définitif", "Straßenbahn", "llllllll", "committee", "ÿÿÿÿÿÿÿÿ", "accommodation"]
    docs = [(0, None), (1, ""), (2, "short words only"), (3, "a" * 9000 + " " + "a" * 9001 + " b" * 9), (4, "a" * 9000 + "\t" + "a" * 9001),
            (5, "separate×separate÷Ārticles"), (6, "committee committee comittee comittee comitteee comitteee " + "committee " * 300)]
    for k in range(7, 400):
        found = []
        for word in rng.choices(words, weights=[90, 5, 20, 20, 5, 60, 5, 10], k=30):
            for _ in range(rng.choice([0] * 12 + [1, 1, 2])):
                place = rng.randrange(len(word))
                word = word[:place] + rng.choice(["", word[place] * 2, "e", "ä"]) + word[place + 1:]
            found.append(word)
        docs.append((k, " ".join(found)))
    return docs


@pytest.mark.parametrize("words_per_filter", [spelling_variants.WORDS_PER_FILTER, 100])
def test_variants_equal_all_edits(spark, monkeypatch, words_per_filter):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_FILTER", words_per_filter)
    docs = misspelled_texts()
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, word string")
    words = spelling_variants.word_counts(frame, slip=31)
    counts = plain_counts(docs, 31)
    assert {r.word: r.n for r in words.collect()} == counts
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(words).collect()}
    assert found == plain_variants(counts)
    assert sum(form is not None for form, *_ in found.values()) > 20


def test_chains_of_forms_end_at_their_root(spark):
    counts = {"aaaaaaa" + "b" * k: 2 * 10**k for k in range(8)} | {"zzzzzzzz": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(words).collect()}
    assert found == plain_variants(counts)
    assert found["aaaaaaa"][1] == "aaaaaaabbbbbbb"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "tiny")], "doc_id long, text string")
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs, slip=31)).count() == 0


def test_filter_forgets_no_word_and_lets_few_others_through():
    rng = random.Random(1)
    words = list({"".join(rng.choices(LETTERS, k=9)) for _ in range(4000)})
    made = spelling_variants.WordFilter({9: 2000})
    hashes = spelling_variants.np.array([spelling_variants.word_hash(w) for w in words], "uint64")
    spelling_variants.np.bitwise_or.at(made.blocks, made.block_of(9, hashes[:2000]), spelling_variants._bits_of(hashes[:2000]))
    held = made.may_hold(9, hashes)
    assert held[:2000].all() and held[2000:].mean() < 0.02
    assert not made.may_hold(8, hashes).any()
