"""Articles, licences, tokens and pieces against hand-made answers and the tokenizer libraries."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from taskpulse.llm import article_text, license_rules, piece_encoding, token_counts

ODD_TEXTS = [None, "", " ", "  a  b\n\n", "x▁y ▁", "日本語 🦊\t\r\n", "a" * 3000, "É é İ Σ ΑΣ", "<s> </s> <|endoftext|> <0x41>", "it's 12.5!!"]


def random_texts(seed, n):
    random.seed(seed)
    parts = ["the", "ing", "a", "aa", " ", " ", "\n", "'s", "1", "é", "🦊", "中", "!!", "<|endoftext|>"]
    return ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pieces string")


def test_article_of_a_page():
    page = """<body class=has-sidebar><header>Site</header><div class="menu"><a href="/">Home</a></div>
      <div class="story"><h1>T &lt; 1</h1><p>First, with <b>bo</b>ld text\n and a <a title="a > b" href=x>link</a>.<p>Second
      paragraph is longer than the first.<ul><li>one<li>two</ul><script>var t = "</p>";</script></div>
      <div class="sidebar">Other text that is long enough to matter a lot.</div><form>Name <input></form>
      <div id="comments"><p>A reader says much about the article and more.</p></div><footer>c</footer>"""
    assert article_text.article_text(page) == ("T < 1 First, with bold text and a link . Second paragraph is longer than the first. one two"
                                               .replace("link .", "link."))


def test_article_in_several_parts():
    def paragraphs(name, n):
        return [f"{name} {k} " + "text " * 38 + "end." for k in range(n)]

    def html(texts):
        return "".join(f"<p>{t}</p>" for t in texts)

    links = "<div class=more>" + "<a href=x>Another page of this site</a> " * 10 + "</div>"
    lead, long, short = paragraphs("lead", 3), paragraphs("long", 10), paragraphs("short", 5)
    nested = f"<body><div><h1>Title</h1>{html(lead)}<div class=text>{html(long)}</div></div>{links}"
    assert article_text.article_text(nested) == " ".join(["Title", *lead, *long])
    sections = f"<body>{links}<section id=a>{html(long)}</section><section id=b><h2>Next</h2>{html(short)}</section>"
    assert article_text.article_text(sections) == " ".join([*long, "Next", *short])


def test_article_keeps_what_belongs_to_it():
    def html(name, n):
        return "".join(f"<p>{name} {k} {'text ' * 38}end.</p>" for k in range(n))

    many = " ".join(f"a {k} end." for k in range(5))
    links = "<li><a href=x>Another page</a></li>" * 6
    pages = {
        f"<article><div class=social-history>{html('s', 1)}</div><p class=notice-period>It is short.</p>{html('a', 5)}</article>":
            f"s 0 end. It is short. {many}",
        f"<article>{html('a', 5)}</article><article>{html('b', 2)}</article><div>other</div>": f"{many} b 0 end. b 1 end.",
        f"<main><h1>T</h1><article>{html('a', 5)}</article><article>{html('b', 5)}</article></main>": f"{many} {many.replace('a ', 'b ')}",
        f"<div><h1>Title</h1><p>A short lead.</p></div><div>{html('a', 5)}</div><div>The end.</div><div><a href=x>More.</a></div>":
            f"Title A short lead. {many} The end.",
        f"<main><ul>{links}</ul>{html('a', 5)}<div class=cookie-notice>We use cookies.</div></main>": many}
    for page, text in pages.items():
        assert article_text.article_text(f"<body>{page}</body>").replace("text ", "") in (text, f"T {text}")


def test_unclosed_elements_take_linear_time():
    elements = article_text.parse("<body>" + "<div>x</b>" * 20000)
    assert len(elements) == 20002


def test_article_of_odd_pages(spark):
    pages = {None: "", "": "", "plain &amp; simple": "plain & simple", "<!-- x": "", "<script>a": "", "a<br>b": "a b",
             "<nav>menu</nav>": "", "<article>" + "<div>" * 3000 + "deep": "deep",
             "<body><article><p>One.</p></article><p class=ad>Buy this now, it is very cheap today.</p>": "One."}
    docs = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r[0]: r[1] for r in docs.select("html", article_text.main_text("html")).collect()} == pages


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0; or the MIT license.", None, "", "nothing here",
             "MIT License\n" * 300, "cc by CC-BY 4.0", "GNU General Public License"]
    rows = license_rules.find_licenses(frame(spark, texts)).select("row.doc_id", "places", "licenses").collect()
    labels = {r.doc_id: [p.label for p in r.licenses] for r in rows}
    assert labels == {0: ["apache-2.0", "mit"], 1: [], 2: [], 3: [], 4: ["mit"] * 300, 5: ["cc-by-4.0", "cc-by"], 6: ["gpl"]}
    names = {r.doc_id: [(p.first, p.end) for p in r.places if p.name] for r in rows}
    assert names[0] == [(3, 5), (10, 12)] and names[4] == [(2 * k, 2 * k + 2) for k in range(300)]
    assert license_rules.find_licenses(frame(spark, texts).limit(0)).count() == 0


def test_licenses_written_as_one_word(spark):
    found = {"released under GPLv3": "gpl-3.0", "LGPLv2.1+": "lgpl-2.1", "AGPLv3": "agpl-3.0", "MPLv2": "mpl-2.0", "GPLv2 only": "gpl-2.0",
             "0BSD": "0bsd", "the FreeBSD license": "bsd-2-clause", "Free Public License 1.0.0": "0bsd", "Licence Ouverte 2.0": "etalab-2.0"}
    rows = license_rules.find_licenses(frame(spark, list(found))).select("row.text", "licenses.label").collect()
    assert {r.text: r.label for r in rows} == {text: [label] for text, label in found.items()}


def test_contained_licenses_like_a_plain_comparison(spark):
    """Long texts are compared in stretches, which must not change the result."""
    random.seed(10)
    parts = ["mit license", "apache license version 2 0", "gnu general public license", "version 3", "cc by", "sa 4 0", "word", "gplv2 only"]
    texts = [" ".join(random.choices(parts, k=n)) for n in (5, 60, 400, 1500)]
    for r in license_rules.find_licenses(frame(spark, texts)).collect():
        plain = [p for p in r.places if not any(q.order < p.order and q.first <= p.first and q.end >= p.end for q in r.places)]
        assert r.licenses == plain and plain


def test_document_licenses(spark, tmp_path):
    """Places of the plain names against a search word by word."""
    random.seed(11)
    parts = ["GNU General", "Public License", "Apache", "License", "CC", "BY", "-", "MIT", "\n", "é", "word"]
    texts = [None, "", *(" ".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(150))]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for r in license_rules.document_licenses(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        found = [(k, label) for name, label in license_rules.NAMES.items() for k in range(len(words))
                 if words[k:k + len(name.split())] == name.split()]
        starts = [k for k, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_signatures_are_many_and_gated():
    rules = license_rules.read_signatures()
    assert len(rules) > 200 and all(r.keyword and r.pattern for r in rules)


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(token_counts.default_vocabulary())
    texts = ODD_TEXTS + random_texts(1, 500)
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counted = frame(spark, texts).select("doc_id", token_counts.n_tokens("text")).orderBy("doc_id").collect()
    assert [r[1] for r in counted] == expected


def test_pieces_without_dropout_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.default_model())
    for text in ODD_TEXTS + random_texts(2, 500):
        if text and piece_encoding.SPACE not in text:
            assert piece_encoding.encode(text, piece_encoding.default_model()).tolist() == library.encode(text)


def test_pieces_decode_to_the_text(spark):
    texts = ODD_TEXTS + random_texts(3, 200)
    encoded = piece_encoding.encode_texts(frame(spark, texts), dropout=0.3, seed=5)
    assert encoded.columns == ["doc_id", "text", "pieces"]
    decoded = piece_encoding.decode_texts(encoded).collect()
    assert {r.doc_id: r.decoded for r in decoded} == dict(enumerate(texts))


def test_seeds_give_other_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    ways = {tuple(piece_encoding.encode("regularised segmentations", path, seed, 0.2)) for seed in range(30)}
    again = {tuple(piece_encoding.encode("regularised segmentations", path, seed, 0.2)) for seed in range(30)}
    assert len(ways) > 10 and ways == again


def test_every_place_and_row_is_cut_on_its_own(spark):
    for text in ["segmentations " * 400, "▁ " + "segmentations " * 400]:
        encoded = piece_encoding.encode_texts(frame(spark, [text] * 20), dropout=0.2).collect()
        assert len({tuple(r.pieces) for r in encoded}) == 20
        vocabulary = piece_encoding.vocabulary(piece_encoding.default_model())
        cuts = b"|".join(vocabulary.surface[k] for k in encoded[0].pieces).split(b"| ")
        assert len(set(cuts)) > 10
        again = piece_encoding.encode_texts(frame(spark, [text] * 20).repartition(3), dropout=0.2).collect()
        assert {r.doc_id: r.pieces for r in again} == {r.doc_id: r.pieces for r in encoded}


def plain_merges(table, word, key, dropout):
    """One candidate after another on a plain list of strings."""
    parts, dead, turn = list(word), set(), 0
    while True:
        agenda = [(table.order[table.ids[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in table.ids and at not in dead]
        if not agenda:
            return parts
        _, at = min(agenda)
        if piece_encoding.skipped(key, turn, dropout):
            dead.add(at)
        else:
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            dead = {d if d < at else d - 1 for d in dead if d not in (at - 1, at, at + 1)}
        turn += 1


@pytest.mark.parametrize("longest", [piece_encoding.LONG_WORD, 0])
def test_words_merge_like_plain_lists(monkeypatch, longest):
    """Both ways of merging, in arrays and with a heap, make the same draws."""
    monkeypatch.setattr(piece_encoding, "LONG_WORD", longest)
    table = piece_encoding.vocabulary(piece_encoding.default_model())
    random.seed(6)
    texts = ["".join(random.choices("aabthetionring.1é", k=random.randint(1, 30))) for _ in range(1500)]
    found = piece_encoding.encode_many(texts, [0] * len(texts), piece_encoding.default_model(), 3, 0.2)
    for text, pieces in zip(texts, found.to_pylist()):
        key = piece_encoding.mix(np.array([xxhash.xxh3_64_intdigest(f"0 {text}".encode(), 3)], np.uint64))
        assert pieces == [table.ids[p] for p in plain_merges(table, piece_encoding.SPACE + text, key, 0.2)]
