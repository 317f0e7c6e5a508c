"""Encode texts as SentencePiece BPE pieces with seeded merge-dropout, and decode them.

Pieces are merged as the vocabulary's scores order it, best first and leftmost
among equals.  With dropout, each candidate merge that comes up is skipped at the
given rate; its pair is only tried again after a neighbour has changed.  Whether
it is skipped follows from a hash of the seed, the text, the row's key, the word's
place in the text and the candidate's number.  So every row and every place has a
segmentation of its own, which is the same each time; all decode to the same text.

No piece joins a character to a following space, so words are merged on their
own: those of many texts lie in one array, and each turn takes the best candidate
of every word.  Characters outside the vocabulary become their UTF-8 bytes, as
does a literal U+2581, which the vocabulary uses for the space.  NULL has no
pieces and decodes to NULL, the empty text has none and decodes to itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from taskpulse.llm.shingles import mix
from taskpulse.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words over this length are merged one by one with a heap, as a turn for one word costs as much as its length.
LONG_WORD = 300
NEVER = np.iinfo(np.int64).max
SLOT_BITS = 20
#: Characters whose words are merged together, and documents that are held as Python objects at a time.
CHARACTERS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 256


class Vocabulary:
    """Piece ids and merge order of a BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        special = {k for k in ids if model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k)}
        self.ids = {model.id_to_piece(k): k for k in ids if k not in special}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.surface = [b""] * self.size
        for piece, k in self.ids.items():
            self.surface[k] = piece.replace(SPACE, " ").encode()
        for value, k in enumerate(self.bytes):
            self.surface[k] = bytes([value])
        #: The merge order of each id; equal scores share a place.
        _, self.order = np.unique([-model.get_score(k) for k in ids], return_inverse=True)
        #: The id of each character, or -1.
        self.characters = np.full(0x110000, -1, np.int32 if self.size**2 < 2**31 else np.int64)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = k
        self.characters[ord(" ")], self.characters[ord(SPACE)] = self.characters[ord(SPACE)], -1
        pairs = {self.ids[p[:i]] * self.size + self.ids[p[i:]]: k for p, k in self.ids.items()
                 for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids}
        self.pairs = np.array(sorted(pairs), self.characters.dtype)
        self.merges = np.array([pairs[k] for k in self.pairs.tolist()], self.characters.dtype)

        # Where a pair's slot belongs to it alone, one look tells its place among the pairs.
        slots = self.slot(self.pairs)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.places[slots] = np.arange(slots.size)
        self.places[np.flatnonzero(np.bincount(slots) > 1)] = -1

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of ids merges to, or -1."""
        pair = left * self.pairs.dtype.type(self.size) + right
        at = self.places[self.slot(pair)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.pairs, pair[shared]), self.pairs.size - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merges[at], self.pairs.dtype.type(-1))

    def decode(self, pieces) -> str:
        """The text of the pieces, without the space that encoding puts first."""
        return b"".join(map(self.surface.__getitem__, pieces))[1:].decode()


def skipped(word_keys: np.ndarray, turn: int | np.ndarray, dropout: float) -> np.ndarray:
    """Whether the candidate that comes up in a word at a turn is skipped."""
    return mix(word_keys + np.asarray(turn, np.uint64)) < np.uint64(min(int(dropout * 2**64), 2**64 - 1))


def merge_words(table: Vocabulary, pieces: np.ndarray, first: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Merge the words that start at ``first`` in place; tells which places still hold a piece."""
    size = pieces.size
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    after[np.append(first[1:], size) - 1] = before[first] = -1
    into, agenda, held = np.empty_like(pieces), np.empty(size, np.int64), np.ones(size, bool)

    def propose(left: np.ndarray) -> None:
        right = after[left]
        found = table.merged(pieces[left], np.where(right >= 0, pieces[right], -1))
        into[left] = found
        agenda[left] = np.where(found >= 0, (table.order[found] << 32) + left, NEVER)

    places = np.arange(size)
    propose(places)
    for turn in count():
        best = np.minimum.reduceat(agenda[places], first) if places.size else places
        busy = best != NEVER
        if not busy.any():
            return held
        if 4 * busy.sum() < 3 * busy.size:  # leave finished words behind
            lengths = np.diff(first, append=places.size)
            places, lengths, keys, best = places[np.repeat(busy, lengths)], lengths[busy], keys[busy], best[busy]
            first, busy = np.cumsum(lengths) - lengths, busy[busy]
        left = best[busy] & 0xFFFFFFFF
        if dropout:
            skip = skipped(keys[busy], turn, dropout)
            agenda[left[skip]] = NEVER
            left = left[~skip]
        right = after[left]
        pieces[left], held[right], agenda[right] = into[left], False, NEVER
        after[left] = beyond = after[right]
        before[beyond[beyond >= 0]] = left[beyond >= 0]
        left = np.concatenate([left, before[left]])
        propose(left[left >= 0])


def merge_long_word(table: Vocabulary, pieces: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    """The same for a single word, with a heap."""
    symbols, held = pieces.tolist(), np.ones(pieces.size, bool)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    turns = chain.from_iterable(skipped(key, np.arange(k, k + 1024), dropout).tolist() for k in count(0, 1024))
    first = table.merged(pieces[:-1], pieces[1:])
    agenda = [(int(table.order[k]), at, symbols[at], symbols[at + 1], k) for at, k in enumerate(first.tolist()) if k >= 0]
    agenda.sort()

    def propose(left: int, right: int) -> None:
        if left >= 0 and right < len(symbols):
            k = int(table.merged(*np.array([[symbols[left]], [symbols[right]]], table.pairs.dtype))[0])
            if k >= 0:
                heappush(agenda, (int(table.order[k]), left, symbols[left], symbols[right], k))

    while agenda:
        _, left, *pair, merged = heappop(agenda)
        right = after[left]
        if not held[left] or right == len(symbols) or [symbols[left], symbols[right]] != pair:
            continue  # one of its parts has been merged otherwise
        if next(turns):
            continue
        symbols[left], held[right] = merged, False
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        propose(left, after[left])
        propose(before[left], left)
    pieces[:] = symbols
    return held


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_many(texts: list[str | None], keys: list[int], path: str, seed: int = 0, dropout: float = 0.0) -> pa.ListArray:
    """The piece ids of each text; NULL for NULL."""
    table = vocabulary(path)
    letters = [np.frombuffer((" " + t if t else "").encode("utf-32-le"), "<u4") for t in texts]
    begin = np.cumsum([0, *(a.size for a in letters)])
    letters = np.concatenate([np.empty(0, np.uint32), *letters])
    pieces, held = table.characters[letters], np.ones(letters.size, bool)

    space, literal = letters == ord(" "), letters == ord(SPACE)
    starts = space | literal
    starts[1:] = starts[1:] & ~space[:-1] | literal[1:] | literal[:-1]
    starts[begin[:-1][np.diff(begin) > 0]] = True
    starts = np.flatnonzero(starts)
    lengths = np.diff(starts, append=letters.size)
    hashes = np.array([xxhash.xxh3_64_intdigest(f"{k} {t}".encode(), seed) for t, k in zip(texts, keys)], np.uint64)
    text = np.searchsorted(begin, starts, "right") - 1
    word_keys = mix(hashes[text] + (starts - begin[text]).astype(np.uint64))

    for k in np.flatnonzero(lengths > LONG_WORD):
        part = slice(starts[k], starts[k] + lengths[k])
        held[part] = merge_long_word(table, pieces[part], word_keys[k], dropout)
    short = lengths <= LONG_WORD
    starts, lengths, word_keys = starts[short], lengths[short], word_keys[short]
    group = np.cumsum(lengths) // CHARACTERS_AT_ONCE
    for words in np.split(np.arange(starts.size), np.flatnonzero(np.diff(group)) + 1):
        if not words.size:
            continue
        first = np.cumsum(lengths[words]) - lengths[words]
        places = np.repeat(starts[words] - first, lengths[words]) + np.arange(lengths[words].sum())
        merged = pieces[places]
        held[places] = merge_words(table, merged, first, word_keys[words], dropout)
        pieces[places] = merged

    unknown = held & (pieces < 0)
    width = np.where(unknown, 1 + sum((letters >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000)), held)
    found = np.repeat(pieces, width)
    found[found < 0] = table.bytes[np.frombuffer(letters[unknown].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    ends = np.append(0, np.cumsum(width))[begin]
    missing = np.array([t is None for t in texts] + [False], bool)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32), mask=missing), pa.array(found.astype(np.int32)))


def encode(text: str, path: str, seed: int = 0, dropout: float = 0.0, key: int = 0) -> np.ndarray:
    """The piece ids of one text; without dropout, those of the SentencePiece library.

    With dropout, rows of the same text have segmentations of their own if their ``key`` differs.
    """
    return encode_many([text], [key], path, seed, dropout).values.to_numpy()


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, text_column: str = "text", pieces_column: str = "pieces", model: str | None = None,
                 seed: int = 1, dropout: float = 0.1, key_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The rows with an added (or replaced) column of piece ids; every executor reads ``model`` from its own disk.

    Rows of the same text that differ in ``key_columns`` are cut independently.
    """
    path = model or default_model()

    def run(batches):
        for batch in _few_rows(batches):
            at = batch.schema.get_field_index(text_column)
            texts, keys = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            yield batch.set_column(batch.num_columns - 1, pieces_column, encode_many(texts, keys, path, seed, dropout))

    kept = [c for c in docs.columns if c != pieces_column]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(pieces_column)).schema
    return docs.select(*kept, F.xxhash64(*key_columns).alias(pieces_column)).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, pieces_column: str = "pieces", text_column: str = "decoded",
                 model: str | None = None) -> DataFrame:
    """The rows with an added (or replaced) column of the texts that the pieces stand for."""
    path = model or default_model()

    def run(batches):
        for batch in _few_rows(batches):
            pieces = batch.column(batch.schema.get_field_index(pieces_column))
            texts = pa.array([vocabulary(path).decode(p.values.to_numpy().tolist()) if p.is_valid else None for p in pieces],
                             pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], schema=batch.schema)

    rows = encoded.withColumn(text_column, F.lit(None).cast("string"))
    last = [*(c for c in rows.columns if c != text_column), text_column]
    return rows.select(last).mapInArrow(run, rows.select(last).schema)


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Encode every document with dropout and tell whether decoding gives its text back."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs))
    return decoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
                          F.col("text").eqNullSafe(F.col("decoded")).alias("restored"), "pieces")
