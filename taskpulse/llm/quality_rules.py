"""Rule-based quality filter: a threshold table compiled into one projection.

A rule is a row of ``RULES``: a measure and the range it has to lie in.  The
whole table becomes one boolean expression per document, so the filter is a
single pass over the corpus without user functions or shuffles.

Function words tell prose from lists of names and keywords.  Those of the listed
languages are known; a text mostly in another script than Latin has none to
count, so the rule leaves it alone.

A text that is NULL has no words.  It and the empty text fail the length rule.
Repeated rows are judged one by one, each the same way.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taskpulse.sources.tables import table_path

WHITE_SPACE = r"\x20\x09-\x0D"

#: Frequent function words, counted in lower case: English, French, German, Spanish, Italian, Portuguese, Dutch,
#: Scandinavian languages, Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian, Vietnamese.
STOP_WORDS = (
    "the be to of and that have with is in it for on was as are "
    "le la les de des du et en un une que qui dans pour est "
    "der die das und ist ein eine zu den von mit nicht sich "
    "el los las y del por con para se es una no su "
    "il di che non per sono della gli "
    "o os as e do da em um uma não ao "
    "het een van op dat niet aan voor "
    "och att det som på är av til og ikke "
    "w i z na nie że jest do od "
    "a je v ve že si pro "
    "și cu nu din este "
    "az és hogy nem egy "
    "ja on ei oli että "
    "ve bir bu için ile "
    "yang dan di untuk dengan "
    "và là của có không"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``, or without the measure; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Length, then repetition, then symbols, function words and lines.
RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeat_ratio", high=0.5),
    Rule("word_length", "mean_word_length", low=2, high=12),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("function_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("bullet_lines", "bullet_line_ratio", high=0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", high=0.3),
)

#: The rules that alone decide ``base_failed``.
BASE_RULES = ("too_short", "repeated_words")


def _any_of(words: list[str]) -> str:
    """A pattern of the words, grouped by first letter so that few alternatives are tried at a place."""
    groups = groupby(sorted(set(words)), key=lambda w: w[0])
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in group)})" for first, group in groups)


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _covered_words(windows: Column) -> Column:
    """Words in windows of three that occur at least twice.

    ``windows`` is an array of (hash, position) sorted by both, so equal
    windows are neighbours.
    """
    repeated = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i - 1)["h"])
                        | (w["h"] == F.get(windows, i + 1)["h"]))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + s + 3 - F.greatest(s, acc["end"])).alias("n"), (s + 3).alias("end")),
        lambda acc: acc["n"].cast("long"))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every measure that rules can name, beside the whole input row in ``row``.

    Windows of three words are compared by a 64-bit hash within one text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    pieces = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), f"[{WHITE_SPACE}]+")
    words = docs.select(
        F.struct("*").alias("row"), text.alias("text"),
        F.array_remove(pieces, "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias("lines"))
    stop = f"(?:^|[{WHITE_SPACE}])(?:{_any_of(STOP_WORDS)})(?=[{WHITE_SPACE},.;:!?]|$)"
    counted = words.select(
        "row", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(stop)).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•‣]"))).alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"))
    # The last two windows are padded with NULLs and therefore never equal a full one.
    following = [F.slice("words", k, F.greatest(F.size("words"), F.lit(1))) for k in (2, 3)]
    windows = F.transform(F.arrays_zip("words", *following), lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))
    counted = counted.withColumn("windows", F.sort_array(windows)).drop("words")
    counted = counted.withColumn("n_repeat_words", F.coalesce(_covered_words(F.col("windows")), F.lit(0))).drop("windows")
    return counted.select(
        *[c for c in counted.columns if c != "text"],
        _ratio(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_ratio"),
        _ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
        _ratio(F.col("n_symbols"), F.col("word_chars")).alias("symbol_ratio"),
        F.when(F.octet_length("text") <= 1.5 * F.length("text"),
               _ratio(F.col("n_stop_words"), F.col("n_words"))).alias("stop_word_ratio"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_ratio"),
        _ratio(F.col("n_bullet_lines"), F.col("n_lines")).alias("bullet_line_ratio"),
        _ratio(F.col("n_ellipsis_lines"), F.col("n_lines")).alias("ellipsis_line_ratio"))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules a measured document breaks, in the order of the table."""
    def broken(rule: Rule) -> Column:
        measure = F.col(rule.measure)
        low = F.lit(False) if rule.low is None else measure < rule.low
        high = F.lit(False) if rule.high is None else measure > rule.high
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """Documents in ``row`` with their measures and ``failed``, the names of broken rules."""
    return measured(docs, text_column).withColumn("failed", failed_rules(rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """The input rows, all columns unchanged, of documents that break no rule.

    The row number in the condition keeps the filter above the projection.  Pushed below it, the
    condition would repeat every measure wherever it is used.
    """
    judged = judge(docs, rules, text_column).withColumn("line", F.monotonically_increasing_id())
    return judged.filter((F.size("failed") == 0) & (F.col("line") >= 0)).select("row.*")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Judge every document: its counts, whether length or repetition fails it, and the verdict."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    base = F.arrays_overlap("failed", F.array(*[F.lit(x) for x in BASE_RULES]))
    return judge(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.size("failed") == 0).alias("kept"), "failed")
