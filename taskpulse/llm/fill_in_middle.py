"""Cut texts in three and move the middle to the end, so that a model learns to fill gaps.

A text is cut between units (lines by default).  Its bytes fall into fixed
blocks, and a Fenwick tree over the blocks holds how many units end in each
and how many code points start in it.  Walking the tree down by halving steps
finds the block of a cut; only that block is searched for the place.

Where a text is cut, and which of the two orders it gets, follows from the
seed and the row's key alone.  Texts that are empty or hold a marker stay as
they are (``plain``).  A NULL text counts as the empty one, and a NULL key as
an empty key, so rows that share a text and a key are cut alike.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taskpulse.llm.shingles import texts_of
from taskpulse.sources.tables import table_path

BLOCK_SIZE = 4096
#: Texts that are held as Python objects at a time.
ROWS_AT_ONCE = 256
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_END = ord("\n")


def fenwick_tree(counts: np.ndarray) -> np.ndarray:
    """Node ``k`` (from 1) holds the sum of the ``k & -k`` counts up to the ``k``-th; counts are rows."""
    through = np.concatenate([np.zeros_like(counts[:1]), np.cumsum(counts, axis=0)])
    nodes = np.arange(len(through))
    return through - through[nodes - (nodes & -nodes)]


class UnitIndex:
    """Finds the end of any unit of a UTF-8 text."""

    def __init__(self, text: bytes, block_size: int = BLOCK_SIZE):
        self.data, self.block_size = np.frombuffer(text, np.uint8), block_size
        open_end = bool(text) and text[-1] != LINE_END
        counts = np.zeros((0, 2), np.int64)
        if text:
            first = np.arange(0, self.data.size, block_size)
            counts = np.stack([np.add.reduceat(self.data == LINE_END, first, dtype=np.int64),
                               np.add.reduceat((self.data & 0xC0) != 0x80, first, dtype=np.int64)], axis=1)
        self.tree = fenwick_tree(counts)
        self.closed, self.n_chars = (int(n) for n in counts.sum(axis=0))
        self.n_units = self.closed + open_end

    def end_of(self, units: int) -> tuple[int, int]:
        """The byte and the code point after the first ``units`` units."""
        if units == 0:
            return 0, 0
        if units > self.closed:
            return self.data.size, self.n_chars
        block, left, chars = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < left:
                block += step
                left -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
            step >>= 1
        start = block * self.block_size
        inside = self.data[start:start + self.block_size]
        end = int(np.flatnonzero(inside == LINE_END)[left - 1]) + 1
        return start + end, chars + int(np.count_nonzero((inside[:end] & 0xC0) != 0x80))


@dataclass(frozen=True)
class Cuts:
    """How texts are cut: the seed, and in percent how many are cut at all and how many of these start with the suffix."""

    seed: int = 7
    percent_cut: int = 100
    percent_suffix_first: int = 50

    def apply(self, text: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
        """(units, form, code points of the prefix and of the middle, output) of one text."""
        index = UnitIndex(text)
        n = index.n_units
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        first, second, cut, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
        if not text or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)) or cut % 100 >= self.percent_cut:
            return n, "plain", None, None, text
        (a, chars_a), (b, chars_b) = (index.end_of(k) for k in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < self.percent_suffix_first:
            form, parts = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
        else:
            form, parts = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
        return n, form, chars_a, chars_b - chars_a, b"".join(parts)


def fill_in_middle(docs: DataFrame, key_column: str = "doc_id", text_column: str = "text", cuts: Cuts = Cuts()) -> DataFrame:
    """Per row: its ``key``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the text in its new order.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, where both numbers are NULL.
    """
    columns = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                names = rows.column("name").to_pylist()
                found = zip(*(cuts.apply(text or b"", name) for text, name in zip(texts_of(rows.column("text")), names)))
                arrays = [pa.array(values, kind) for values, kind in zip(found, columns.values())]
                arrays[-1] = arrays[-1].cast(pa.string())
                yield pa.record_batch([rows.column("key"), *arrays], ["key", *columns])

    key = F.col(key_column)
    texts = docs.select(key.alias("key"), F.coalesce(key.cast("string"), F.lit("")).alias("name"), F.col(text_column).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    part = F.split(F.col(output), "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def document_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its middle lines moved to the end, as digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(table_path(location, "documents")))
    return cut.select(F.col("key").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
