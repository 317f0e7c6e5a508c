"""Find and mask personal data: cues first, then a local parse around each.

One Aho-Corasick pass over a text finds the places where personal data can be:
at-signs, plus signs and digits, schemes of web addresses, and words such as
"iban" or "token".  From such an anchor a parser that looks only at the
surrounding characters finds where the address or number begins and ends, and
checks it.  Words are found in capitals and small letters alike.

A NULL or empty text has no spans.  Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from taskpulse.sources.tables import table_path

#: Kinds of spans in the order in which they are listed; the first four have fixed patterns.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
PATTERN_KINDS = KINDS[:4]

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

#: What can stand in, beside or before personal data, by the parser that looks further.
CUES = {
    "at": ("@",),
    "plus": ("+",),
    "digit": tuple("0123456789"),
    "scheme": ("://",),
    "iban": ("iban",),
    "account": ("account", "acct", "ssn", "social security", "passport", "tax id", "tax-id"),
    "secret": ("password", "passwd", "token", "secret", "api_key", "apikey", "api key", "api-key", "access_key", "access key"),
}

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]++(?::[^\s/@]*+)?(?=@)")
IBAN = re.compile(r"[ :#=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
ACCOUNT = re.compile(r"(?: (?:number|no\b\.?|is)){0,2}[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,17})", re.I)
SECRET = re.compile(r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?([A-Za-z0-9_+/.-]{8,})")


@cache
def _cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for parser, words in CUES.items():
        for word in words:
            found.add_word(word, (parser, len(word)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _passes_iban(code: str) -> bool:
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in a text, by kind as in ``KINDS``, then by start."""
    spans = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        if valid:
            spans[kind].append((kind, start, end))
        done[kind] = end

    text = text or ""
    lowered = text.replace("İ", "i").lower()  # as long as the text: no other letter gets longer
    for last, (parser, length) in _cues().iter(lowered):
        at = last + 1 - length
        if parser == "digit":
            if at >= done["ip"]:
                chain = DOTTED.match(text, at)
                done["ip"] = chain.end()
                parts = chain[0].split(".")
                start = at
                for k in range(0, len(parts) - 3, 4):
                    address = parts[k:k + 4]
                    end = start + sum(map(len, address)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in address):
                        spans["ip"].append(("ip", start, end))
                    start = end + 1
            if at >= done["card"]:
                run = CARD.match(text, at)
                if run:
                    digits = re.sub("[ -]", "", run[0])
                    add("card", at, run.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits))
        elif parser == "at":
            domain = DOMAIN.match(text, at + 1)
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if domain and start < at:
                add("email", start, domain.end())
        elif parser == "plus":
            number = PHONE.match(text, at)
            if number and at >= done["phone"]:
                add("phone", at, number.end(), 8 <= sum(c.isdigit() for c in number[0]) <= 15)
        elif parser == "scheme":
            login = LOGIN.match(text, last + 1)
            if login:
                add("login", login.start(), login.end())
        elif parser == "iban":
            code = IBAN.match(text, last + 1)
            if code and code.start(1) >= done["account"]:
                add("account", *code.span(1), _passes_iban(code[1]))
        else:
            value = (ACCOUNT if parser == "account" else SECRET).match(text, last + 1)
            if value and value.start(1) >= done[parser]:
                add(parser, *value.span(1), any(c.isdigit() for c in value[1]))
    return [span for kind in KINDS for span in spans[kind]]


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    if text is None:
        return None
    parts, end = [], 0
    for kind, start, stop in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


@F.pandas_udf(SPANS)
def personal_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("kind", "start", "end"), span)) for span in find_spans(text)])


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """The rows with an added (or replaced) column of spans."""
    return docs.withColumn(spans_column, personal_spans(F.col(text_column)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with personal data in the text replaced by its kind, such as ``[EMAIL]``."""
    return docs.withColumn(text_column, masked(F.col(text_column)))


def _of_kinds(kinds) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the spans of fixed patterns."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    fixed = _of_kinds(PATTERN_KINDS)
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
