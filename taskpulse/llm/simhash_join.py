"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set in
over half of the hashes of a text's word shingles, repeats included.
Documents link when their fingerprints differ in at most ``bits`` places; a
group is a connected component of links.

1. Equal fingerprints are put together, so a group of copies counts once.
2. A fingerprint is cut into the fewest segments of which one differs in at
   most one bit wherever two fingerprints link: three for four bits.
3. Every fingerprint is first compared with one that shares a whole segment,
   which joins most of each group of near copies.
4. Each segment is then indexed once for each of its bits, with that bit left
   out.  Fingerprints that link share such a variant and meet in one task, which
   compares only those that aren't known to be connected.  A variant that very
   many share is dealt out: its largest group in parts, all others to each.

Texts without words, and NULL texts, have the fingerprint zero and link like
any other.  Rows without an id get the smallest id of their group, which is
NULL where no row of it has one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taskpulse.llm.components import connected_components
from taskpulse.llm.shingles import texts_of
from taskpulse.sources.storage import new_location
from taskpulse.sources.tables import table_path

WIDTH = 64
SEED = 42
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 1 << 14
#: Fingerprints with one variant that a task compares, and those from which on each is compared with all at once.
PART_ROWS = 1 << 20
LONG_RUN = 32


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """The fingerprint of a UTF-8 text over runs of ``size`` words; A-Z counts as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(WIDTH, np.int64)
    for first in range(0, hashes.size, SHINGLES_AT_ONCE):
        part = hashes[first:first + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, WIDTH // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, size: int = 4) -> DataFrame:
    """(id, print) of each row of (id, text), the fingerprint as a signed number."""
    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t, size) for t in texts_of(batch.column("text"))), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return texts.mapInArrow(run, "id long, print long")


def _bits(first: int, end: int) -> int:
    return (1 << end) - (1 << first)


def _kept(mask: int) -> Column:
    """The fingerprint's bits of a mask, with the mask itself as part of the hash."""
    signed = mask - (1 << WIDTH) if mask >> (WIDTH - 1) else mask
    return F.xxhash64(F.lit(signed), F.col("print").bitwiseAND(F.lit(signed)))


def segments(bits: int) -> list[range]:
    """The fewest segments such that one of them differs in at most one bit if the whole does in at most ``bits``."""
    count = bits // 2 + 1
    cuts = [WIDTH * k // count for k in range(count + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def segment_keys(bits: int) -> Column:
    return F.array(*(_kept(_bits(s.start, s.stop)) for s in segments(bits)))


def variant_keys(bits: int, among: list[range] | None = None) -> Column:
    """One key for each bit of each segment, which leaves this bit out."""
    return F.array(*(_kept(_bits(s.start, s.stop) ^ (1 << k)) for s in among or segments(bits) for k in s))


def _near(a: str, b: str, bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= bits


def first_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links of (id, print) rows with the print of the smallest id that shares a segment: (a, b)."""
    dealt = prints.select("id", "print", F.explode(segment_keys(bits)).alias("key"))
    first = dealt.groupBy("key").agg(F.min_by("print", "id").alias("first"))
    return dealt.join(first, "key").where((F.col("print") != F.col("first")) & _near("print", "first", bits)).select(
        F.col("print").alias("a"), F.col("first").alias("b"))


def crowded_keys(grouped: DataFrame, bits: int, part_rows: int) -> DataFrame:
    """(key, parts, largest) of the variants that so many fingerprints share that they are dealt out in parts.

    A variant joins two values of its segment, so one of them is crowded too.
    There are few of those, and they are found by counting segments only.
    """
    crowds = []
    for place, segment in enumerate(segments(bits)):
        rows = grouped.withColumn("segment", segment_keys(bits)[place])
        crowd = rows.groupBy("segment").count().where(F.col("count") > part_rows / 2).select("segment")
        crowds.append(rows.join(crowd, "segment", "left_semi").withColumn("key", F.explode(variant_keys(bits, [segment]))))
    rows = reduce(DataFrame.union, crowds)
    return rows.groupBy("key").agg(F.ceil(2 * F.count("*") / part_rows).cast("int").alias("parts"),
                                   F.max_by("group", "size").alias("largest"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining ``a`` with ``b``; each label is the smallest number of its component."""
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    return label


def linked_groups(key: np.ndarray, group: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all groups which have near fingerprints under one key; keys are sorted.

    Rows that are known to be connected are not compared any more.
    """
    names, code = np.unique(group, return_inverse=True)
    label = np.arange(names.size)

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        nonlocal label
        near = (label[code[i]] != label[code[j]]) & (np.bitwise_count((prints[i] ^ prints[j]).view(np.uint64)) <= bits)
        if near.any():
            i, j = np.broadcast_arrays(i, j)
            label = _merge(label, code[i[near]], code[j[near]])

    start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    length = np.diff(start, append=key.size)
    for first, size in zip(start[length > LONG_RUN], length[length > LONG_RUN]):
        rows = np.arange(first, first + size)
        largest = np.bincount(label[code[rows]]).argmax()
        for k in rows[label[code[rows]] != largest]:
            compare(np.array([k]), rows[label[code[rows]] != label[code[k]]])
    end = np.repeat(start + length, length)
    i = np.flatnonzero(np.repeat(length <= LONG_RUN, length))
    for step in range(1, LONG_RUN):
        i = i[i + step < end[i]]
        compare(i, i + step)
    other = np.flatnonzero(label != np.arange(names.size))
    return names[other], names[label[other]]


def links_between(grouped: DataFrame, bits: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links that connect different groups of (group, size, print) rows: (a, b)."""
    spark = grouped.sparkSession
    path = new_location(spark, "crowded-variants")
    crowded_keys(grouped, bits, part_rows).write.parquet(path)
    # Of a crowded key's largest group, each part gets some rows; it gets all others.
    own = F.array(F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    part = (F.when(F.col("parts").isNull(), F.array(F.lit(0))).when(F.col("group") == F.col("largest"), own)
            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = grouped.select("group", "print", F.explode(variant_keys(bits)).alias("key"))
    dealt = dealt.join(spark.read.parquet(path), "key", "left").select("key", "group", "print", F.explode(part).alias("part"))
    dealt = dealt.select(F.xxhash64("key", "part").alias("key"), "group", "print").repartition("key").sortWithinPartitions("key")

    def run(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.append(h, c.to_numpy()) for h, c in zip(held, batch.columns)]
            done = np.searchsorted(held[0], held[0][-1])
            yield links([h[:done] for h in held])
            held = [h[done:] for h in held]
        yield links(held)

    def links(rows):
        a, b = linked_groups(*rows, bits) if rows[0].size else (rows[0], rows[0])
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _labelled(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """The rows with ``column`` replaced by its component, where it has one."""
    joined = rows.join(components.withColumnRenamed("id", column), column, "left")
    return joined.withColumn(column, F.coalesce("component", column)).drop("component")


def near_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = 4, bits: int = 4) -> DataFrame:
    """Per row: ``id``, ``print`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    path = new_location(spark, "fingerprints")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    fingerprints(texts, size).write.parquet(path)
    rows = spark.read.parquet(path)
    # A group is named after one of its fingerprints; ids come back at the end, as they may be missing.
    prints = rows.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    near = connected_components(first_links(prints, bits), "a", "b")
    grouped = _labelled(prints.withColumn("group", F.col("print")), "group", near).checkpoint()
    sizes = grouped.groupBy("group").agg(F.count("*").alias("size"))
    between = connected_components(links_between(grouped.join(sizes, "group"), bits), "a", "b")
    final = _labelled(grouped, "group", between)
    smallest = final.groupBy("group").agg(F.min("id").alias("component_id"))
    return rows.join(final.join(smallest, "group").select("print", "component_id"), "print").select("id", "print", "component_id")


def document_fingerprint_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most four bits, directly or through others."""
    found = near_fingerprints(spark.read.parquet(table_path(location, "documents")))
    digits = F.lower(F.lpad(F.hex("print"), WIDTH // 4, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
