"""Count the tokens of texts under a word-level BPE vocabulary with numpy.

The words of many texts are merged together: all distinct words lie one after
another in one array of symbols, and each round merges the lowest-ranked pair
of every word at once.  The symbols that are left when no word has a pair to
merge are its tokens.

Counts equal those of the ``tokenizers`` library without added special tokens:
text is brought to NFC and lower case, white space separates words and is
dropped, and the string of a special token counts as one.  NULL and the empty
text have none.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from taskpulse.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
#: How texts fall into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END_OF_WORD = "</w>"
#: Characters of text whose words are merged together.
CHARACTERS_AT_ONCE = 1 << 22
NEVER = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it can be seen, else the next one from U+0100."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unseen = (chr(k) for k in range(0x100, 0x200))
    return [chr(b) if b in seen else next(unseen) for b in range(256)]


class Merges:
    """The merge table of a vocabulary file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        ids = described["model"]["vocab"]
        self.size = len(ids)
        self.inside = np.array([ids[s] for s in _byte_symbols()])
        self.ending = np.array([ids[s + END_OF_WORD] for s in _byte_symbols()])
        pairs = described["model"]["merges"]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs])[order]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in described["added_tokens"]) or r"(?!)")

    def tokens(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, last = self.inside[data], np.cumsum(lengths) - 1
        symbols[last] = self.ending[data[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = lengths
        while symbols.size:
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), self.keys.size - 1)
            can = (self.keys[at] == pairs) & (word[:-1] == word[1:])
            rank = np.append(np.where(can, self.rank[at], NEVER), NEVER)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=word.size))
            hits = np.flatnonzero((rank == best) & (rank != NEVER))
            # In a run such as "aaaa" every other pair is merged, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            turn = np.arange(hits.size) - np.repeat(run, np.diff(run, append=hits.size))
            hits = hits[turn % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = best != NEVER
            keep[hits + 1] = False
            np.subtract.at(counts, word[hits], 1)
            symbols, word = symbols[keep], word[keep]
        return counts


@cache
def merges(path: str) -> Merges:
    return Merges(path)


def count_tokens(texts: list[str | None], path: str) -> np.ndarray:
    """The number of tokens of each text."""
    table = merges(path)
    known: dict[str, int] = {}
    found, words_in, special = [], [], []
    for text in texts:
        plain = table.special.split(text or "")
        words = []
        for part in plain:
            # The final form of sigma is not used, as letters are lowered one by one.
            words += WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        found += [known.setdefault(w, len(known)) for w in words]
        words_in.append(len(words))
        special.append(len(plain) - 1)
    counts = table.tokens([w.encode() for w in known])
    through = np.cumsum(np.append(0, counts[np.array(found, np.int64)]))
    ends = np.cumsum([0, *words_in])
    return np.diff(through[ends]) + np.array(special)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def n_tokens(text: str, vocabulary: str | None = None) -> Column:
    """The number of tokens of a text column; every executor reads ``vocabulary`` from its own disk."""
    path = vocabulary or default_vocabulary()

    def run(texts: pd.Series) -> pd.Series:
        group = texts.str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
        counts = [count_tokens(part.tolist(), path) for _, part in texts.groupby(group.to_numpy())]
        return pd.Series(np.concatenate(counts) if counts else [], dtype="int64")

    return F.pandas_udf(run, T.LongType())(F.coalesce(F.col(text), F.lit("")))


def document_tokens(spark: SparkSession, location: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(table_path(location, "documents"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
