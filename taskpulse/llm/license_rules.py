"""Find licences named or quoted in texts with ordered signature rules.

Over two hundred patterns stand in ``license_signatures.txt``, the more telling
ones first.  A pattern is tried only if its keyword starts at a word of the
text; the keyword's end may lie within a word, as in "GPLv3".  Where detections
overlap, the earlier rule wins: one that lies within a detection of an earlier
rule is dropped.  All of it is Spark expressions.

Words are runs of digits, letters and characters beyond ASCII; everything
between them counts as one space.  A NULL or empty text has no words and no
detections.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taskpulse.sources.tables import table_path

SIGNATURES = Path(__file__).with_name("license_signatures.txt")
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Marks around matches, in texts whose words hold no control characters.
FIRST, LAST = "\x01", "\x02"
#: Words in a stretch of text within which matches are compared.
STRETCH = 256

#: Plain names whose every place is reported, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Signature(NamedTuple):
    """``strength`` is 1 for the first group of the table, less for each one after it."""

    label: str
    keyword: str
    pattern: str
    strength: float


def read_signatures(path: Path = SIGNATURES) -> list[Signature]:
    """The rules of a table in order; the plain names of ``NAMES`` are always among them."""
    groups = [[line for line in group.splitlines() if line and not line.startswith("#")]
              for group in path.read_text(encoding="utf-8").split("\n\n")]
    groups = [group for group in groups if group]
    rules = [Signature(*(part.strip() for part in line.split("|", 2)), 1 - k / len(groups))
             for k, group in enumerate(groups) for line in group]
    known = {rule.pattern for rule in rules}
    return rules + [Signature(label, name, name, 1 / len(groups)) for name, label in NAMES.items() if name not in known]


def _places(text: Column, rules: Column) -> Column:
    """Where rules match, as an array of (order, label, strength, name, first, end) in words.

    Matches are marked in the text by characters that no word has, so each rule takes one pass.
    """
    marked = F.transform(rules, lambda rule: F.struct(
        rule.alias("rule"), F.regexp_replace(text, rule["pattern"], F.lit(f" {FIRST}$1{LAST}")).alias("text")))
    marked = F.filter(marked, lambda m: F.contains(m["text"], F.lit(FIRST)))

    def located(rule: Column, words: Column) -> Column:
        def places(mark: Callable[[Column], Column]) -> Column:
            return F.filter(F.transform(words, lambda word, i: F.when(mark(word), i)), lambda i: i.isNotNull())

        spans = F.arrays_zip(places(lambda w: F.startswith(w, F.lit(FIRST))).alias("first"),
                             places(lambda w: F.endswith(w, F.lit(LAST))).alias("last"))
        return F.transform(spans, lambda s: F.struct(
            rule["order"].alias("order"), rule["label"].alias("label"), rule["strength"].alias("strength"),
            rule["name"].alias("name"), s["first"].alias("first"), (s["last"] + 1).alias("end")))

    return F.flatten(F.flatten(F.transform(marked, lambda m: F.transform(
        F.array(F.split(F.btrim(m["text"]), " ")), lambda words: located(m["rule"], words)))))


def _uncontained(places: Column, n_words: Column) -> Column:
    """Places that no earlier rule's place contains; each is compared with those in its own stretch of the text."""
    stretches = F.when(F.size(places) > 0, F.sequence(F.lit(0), F.floor(n_words / STRETCH).cast("int")))

    def kept(stretch: Column) -> Column:
        near = F.filter(places, lambda p: (p["first"] < (stretch + 1) * STRETCH) & (p["end"] > stretch * STRETCH))
        return F.flatten(F.transform(F.array(near), lambda near: F.filter(near, lambda p: (
            p["first"] >= stretch * STRETCH) & ~F.exists(near, lambda q: (
                (q["order"] < p["order"]) & (q["first"] <= p["first"]) & (q["end"] >= p["end"]))))))

    return F.sort_array(F.coalesce(F.flatten(F.transform(stretches, kept)), F.slice(places, 1, 0)))


def find_licenses(docs: DataFrame, rules: list[Signature] | None = None, text_column: str = "text") -> DataFrame:
    """The input row in ``row``, its number of words, and two arrays of detections.

    ``places`` has every match of every rule, ``licenses`` those that no earlier
    rule's match contains.
    """
    rules = rules or read_signatures()
    table = F.array(*[F.struct(F.lit(k).alias("order"), F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"),
                               F.lit(f" ({r.pattern})(?= )").alias("pattern"), F.lit(r.strength).alias("strength"),
                               F.lit(r.pattern in NAMES).alias("name")) for k, r in enumerate(rules)])
    needed = F.lit(f" (?:{'|'.join(sorted({r.keyword for r in rules}))})")
    words = docs.select(F.struct("*").alias("row"), F.array_remove(
        F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), BETWEEN_WORDS), "").alias("words"))
    text = words.select("row", F.size("words").alias("n_words"),
                        F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text"))
    tried = text.withColumn("tried", F.when(F.rlike("text", needed), F.filter(
        table, lambda r: F.contains(F.col("text"), r["keyword"]))))
    places = tried.select("row", "n_words", F.coalesce(
        _places(F.col("text"), F.col("tried")),
        F.array().cast("array<struct<order:int,label:string,strength:double,name:boolean,first:int,end:int>>")).alias("places"))
    return places.withColumn("licenses", _uncontained(F.col("places"), F.col("n_words")))


def _labels(detections: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(detections, lambda p: p["label"])))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licences in every document: places of the plain names, all labels, and the strength of the best rule."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    found = find_licenses(docs).withColumn("names", F.filter("places", lambda p: p["name"]))
    starts = F.transform("names", lambda p: p["first"].cast("long"))
    labels = F.array_sort(F.array_union(_labels(F.col("names")), _labels(F.col("licenses"))))
    return found.select(
        F.col("row.doc_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(_labels(F.col("names")), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["strength"])), F.lit(0.0)).alias("score"))
