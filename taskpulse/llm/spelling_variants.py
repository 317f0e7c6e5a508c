"""Group the spellings of a corpus: which rare words are near a far more frequent one.

Words are runs of letters, A-Z counting as a-z.  Two words are near if one
becomes the other by inserting, deleting or replacing a single letter.  A
word's form is the most frequent of its near words, if that is frequent enough.

1. The vocabulary's words are entered in a blocked Bloom filter: each word sets
   a few bits of one 64-bit block, and words of each length have blocks of
   their own.  Its size has a fixed bound; a vocabulary that is too large for
   it is dealt out over several filters, which are tried in turn.
2. The edits of every word are probed against the filter.  The hash of a word
   is a sum over its letters, so that of an edit follows from running sums and
   no edit is spelled out before it is found.  Each pair of near words is
   found once, from the longer word or from the smaller letter.
3. What the filter lets through is joined to the vocabulary itself, which drops
   the filter's false positives.

NULL texts have no words.  Rows that share an id and a text count as often as
they stand there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from taskpulse.llm.shingles import mix
from taskpulse.sources.storage import new_location
from taskpulse.sources.tables import table_path

#: All letters of lower-cased words: a to z, and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LETTER_CLASS = "[A-Za-zÀ-ÿ]"
LARGE, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of a filter, and blocks of it for each word; words of this length and longer ones share their blocks.
WORDS_PER_FILTER = 1 << 23
BLOCKS_PER_WORD = 0.5
LONG_WORD = 64
BITS_PER_WORD = 5
#: Edits that are probed at a time.
EDITS_AT_ONCE = 1 << 20


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 7,
                fewest: int = 2, slip: int | None = None) -> DataFrame:
    """(word, n) of all words with at least ``shortest`` letters and ``fewest`` places in the texts.

    With ``slip``, about one in so many of a document's words loses a letter
    first, chosen by a checksum of id and word: a source of known misspellings.
    """
    run = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(f"({LETTER_CLASS}{{{shortest},}})")))
    word = F.translate("run", LARGE, SMALL)
    found = docs.select(F.col(id_column).alias("id"), run.alias("run")).select("id", word.alias("word"))
    if slip:
        check = F.crc32(F.concat(F.col("id").cast("string"), F.lit(":"), F.col("word")).cast("binary"))
        place = (F.col("check") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
        found = (found.withColumn("check", check)
                 .select(F.when(F.col("check") % slip == 0, shorter).otherwise(F.col("word")).alias("word"))
                 .where(F.length("word") >= shortest))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def letter_hashes(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter adds to a word's hash at a place."""
    return mix((place.astype(np.uint64) << np.uint64(32)) + letter + np.uint64(1))


def letters_of(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)


def word_hash(word: str) -> int:
    letters = letters_of(word)
    return int(letter_hashes(np.arange(letters.size), letters).sum(dtype=np.uint64))


def _bits_of(hashes: np.ndarray) -> np.ndarray:
    """The bits that words set in their block."""
    bits = np.zeros(hashes.size, np.uint64)
    for k in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return bits


class WordFilter:
    """A blocked Bloom filter with separate blocks for words of each length."""

    def __init__(self, words_of_length: dict[int, int]):
        """``words_of_length`` counts the words to come, those of ``LONG_WORD`` letters or more together."""
        sizes = [math.ceil(BLOCKS_PER_WORD * words_of_length.get(k, 0)) for k in range(LONG_WORD + 1)]
        self.count = np.array(sizes, np.uint64)
        self.first = np.cumsum([0, *sizes[:-1]]).astype(np.uint64)
        self.blocks = np.zeros(sum(sizes), np.uint64)

    def block_of(self, length: int, hashes: np.ndarray) -> np.ndarray:
        length = min(length, LONG_WORD)
        return self.first[length] + ((hashes >> np.uint64(32)) * self.count[length] >> np.uint64(32))

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether words of one length may be among those entered; never wrong if it says no."""
        if not self.count[min(length, LONG_WORD)]:
            return np.zeros(hashes.size, bool)
        bits = _bits_of(hashes)
        return self.blocks[self.block_of(length, hashes)] & bits == bits


def build_filter(words: DataFrame) -> WordFilter:
    """The filter of a vocabulary of at most about ``WORDS_PER_FILTER`` words.

    Executors set the bits and combine them by block; only finished blocks reach the driver.
    """
    length = F.least(F.length("word"), F.lit(LONG_WORD))
    made = WordFilter({r.length: r.n for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()})

    def run(batches):
        for batch in batches:
            found = batch.column(0).to_pylist()
            hashes = np.fromiter(map(word_hash, found), np.uint64, len(found))
            blocks = [made.block_of(len(w), hashes[k:k + 1])[0] for k, w in enumerate(found)]
            yield pa.record_batch([pa.array(np.array(blocks, np.int64)), pa.array(_bits_of(hashes).view(np.int64))], ["block", "bits"])

    blocks = (words.select("word").mapInArrow(run, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    made.blocks[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
    return made


def edits_in(filter: WordFilter, word: str) -> list[str]:
    """Words that the filter lets through among those with one letter less or with one letter replaced by a larger one."""
    letters = letters_of(word)
    size = letters.size
    here = letter_hashes(np.arange(size), letters)
    before = np.cumsum(here) - here
    moved = letter_hashes(np.arange(size) - 1, letters)  # each letter one place further left
    after = moved.sum(dtype=np.uint64) - np.cumsum(moved)
    # Of equal neighbours, only the first one's deletion is tried: the others give the same word.
    changed = np.append(True, letters[1:] != letters[:-1])
    places = np.flatnonzero(changed & filter.may_hold(size - 1, before + after))
    found = [word[:k] + word[k + 1:] for k in places]
    whole = here.sum(dtype=np.uint64)
    step = max(1, EDITS_AT_ONCE // LETTERS.size)
    for first in range(0, size, step):
        part = np.arange(first, min(size, first + step))
        hashes = whole - here[part, None] + letter_hashes(part[:, None], LETTERS[None, :])
        maybe = filter.may_hold(size, hashes.ravel()).reshape(hashes.shape) & (LETTERS[None, :] > letters[part, None])
        found += [word[:first + k] + chr(LETTERS[c]) + word[first + k + 1:] for k, c in zip(*np.nonzero(maybe))]
    return found


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words of a (word, n) vocabulary."""
    parts = max(1, math.ceil(words.count() / WORDS_PER_FILTER))
    found = None
    for part in range(parts):
        made = build_filter(words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part))

        def run(batches, made=made):
            for batch in batches:
                edits = [edits_in(made, word) for word in batch.column("word").to_pylist()]
                at = np.repeat(np.arange(batch.num_rows), [len(e) for e in edits])
                yield pa.record_batch([*batch.take(pa.array(at)).columns, pa.array([e for es in edits for e in es], pa.string())],
                                      ["word", "n", "near"])

        probed = words.select("word", "n").mapInArrow(run, "word string, n long, near string")
        found = probed if found is None else found.union(probed)
    # Several filters may let the same wrong word through, but also the same right one.
    found = found.distinct() if parts > 1 else found
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root): the end of each word's chain of at most ``longest`` forms, found by doubling steps."""
    reached = forms.select("word", F.col("form").alias("root")).where("root IS NOT NULL").checkpoint()
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per word of a (word, n) vocabulary: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the near word of largest ``n`` (of equals the smallest in
    code-point order) if that is at least ``ratio`` times the word's own;
    ``root`` is where following the forms ends.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    enough = -F.col("best.less") >= ratio * F.col("n")
    forms = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(enough, F.col("best.near")).alias("form"),
                          F.when(enough, -F.col("best.less")).alias("form_n")).checkpoint()
    most, least = words.agg(F.max("n"), F.min("n")).first()
    chains = _last_forms(forms, math.ceil(math.log((most or 1) / (least or 1), ratio)) + 1)
    return forms.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, location: str) -> DataFrame:
    """The words of all documents, some with a letter dropped, led back to their frequent spellings."""
    path = new_location(spark, "vocabulary")
    word_counts(spark.read.parquet(table_path(location, "documents")), slip=31).write.parquet(path)
    return spelling_variants(spark.read.parquet(path))
