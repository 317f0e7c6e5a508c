"""Quality rules and personal data against plain Python versions."""

import hashlib
import random
import re
from collections import Counter

from taskpulse.llm import personal_data, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n_words string"

# Made-up texts for the tests.
PROSE = "The house is in the old part of town and it was built for a baker with two sons. "
ODD_TEXTS = [None, "", " \n\t ", "a b c a b c", "one", PROSE * 3, "x y\nx y\n\nx y\n  \n", "### $$$ <<>> " * 30,
             "\n".join(f"Line {k} of the text is as long as it was in the book {k}." for k in range(400))]


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    random.seed(4)
    texts = ODD_TEXTS + [" ".join(random.choices("a b c d e the".split(), k=random.randint(1, 60))) for _ in range(100)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], DOCS)
    rows = quality_rules.judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == {k: counts(t) for k, t in enumerate(texts)}


def test_good_rows_stay_unchanged(spark):
    good = " ".join(f"{w} and the {w}er" for w in "house garden river mountain bridge road forest field tower market".split() * 1)
    good = good + " " + " ".join(f"in {w} it was for {k}" for k, w in enumerate("north south east west".split()))
    docs = spark.createDataFrame([(1, good, "kept"), (1, good, "kept"), (2, None, None), (3, "short", "x")], DOCS)
    assert [tuple(r) for r in quality_rules.keep_good(docs).collect()] == [(1, good, "kept")] * 2
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_spans_equal_the_patterns():
    random.seed(7)
    parts = ["4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "300.1.1.1", "+49 30 123456", "@", "a.b", "x.org", ".", "-", " ", "7", "é"]
    for _ in range(20000):
        text = "".join(random.choices(parts, k=random.randint(0, 8)))
        expected = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == expected, text


def test_masking(spark):
    # Made-up addresses and secrets.
    docs = spark.createDataFrame([(1, "Ask jo@example.org or +1 202 555 0100.", "a"), (2, None, "b"), (3, "", "c"),
                                  (4, 'token = "a1b2c3d4e5f6a7b8c9d0"', "d"), (5, "IBAN DE89 3704 0044 0532 0130 00", "e")], DOCS)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {1: "Ask [EMAIL] or [PHONE].", 2: None, 3: "", 4: 'token = "[SECRET]"', 5: "IBAN [ACCOUNT]"}
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_cues_in_any_spelling():
    # Made-up numbers and secrets.
    token = "x1" * 60
    found = {"Social Security number: 123-45-6789": "account", "Tax ID: 12-3456789": "account", "Passport No. X1234567": "account",
             "Api Key: a1b2c3d4e5": "secret", "İİ PASSWORD = abcdefg1": "secret", f"https://bot:{token}@example": "login"}
    for text, kind in found.items():
        spans = [s for s in personal_data.find_spans(text) if s[0] not in PATTERNS]
        assert [s[0] for s in spans] == [kind], text
        assert text[spans[0][1]:spans[0][2]] in (text.split(": ")[-1], "X1234567", "abcdefg1", f"bot:{token}")


def test_prose_of_other_languages_stays(spark):
    polish = ("Stary dom stoi na skraju lasu i nie jest duży, ale w jego ogrodzie rosną jabłonie. Co roku na jesieni zbieramy owoce, "
              "z których babcia robi dżem. Dzieci biegają do rzeki, a dziadek czyta gazetę przed domem. Wieczorem siedzimy przy ogniu i "
              "śpiewamy piosenki, że aż słychać je w całej wsi. Potem wszyscy idą spać, bo rano trzeba wstać do pracy.")
    russian = ("Старый дом стоит на краю леса, и в саду растут яблони. Каждую осень мы собираем плоды, из которых бабушка варит варенье. "
               "Дети бегают к реке, а дедушка читает газету перед домом. Вечером мы сидим у костра и поём песни, которые слышно во всей "
               "деревне. Потом все идут спать, потому что утром надо рано вставать на работу в поле за рекой.")
    names = " ".join(f"Keyword{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))
    docs = spark.createDataFrame([(1, polish, ""), (2, russian, ""), (3, names, "")], DOCS)
    failed = {r[0]: r[1] for r in quality_rules.judge(docs).select("row.doc_id", "failed").collect()}
    assert failed == {1: [], 2: [], 3: ["function_words"]}


def test_document_quality_and_personal_data(spark, tmp_path):
    """The jobs' digest columns against plain counts and patterns."""
    texts = ODD_TEXTS + ["Ask jo@example.org, +1 202 555 0100 or 10.0.0.1; é 4111 1111 1111 1111. " * 9]
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    for r in quality_rules.document_quality(spark, str(tmp_path)).collect():
        n_words, *_, repeated = expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words) and not (r.base_failed and r.kept)
    for r in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        spans = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
