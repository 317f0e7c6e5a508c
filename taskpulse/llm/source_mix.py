"""Mix documents of several sources to target sizes, dealt out to shuffled shards.

Each source's documents are spread over blocks by a keyed hash.  The target of
a source is met by drawing its blocks in a keyed random order: whole passes
first, then part of another one, whose last block is taken document by document
up to the target.  So no draw depends on where Spark placed a row, and a rerun
takes the same documents.

Which shard gets which draws is settled by a splitting tree.  Its root holds
how many blocks each source has to give; every node hands a multivariate
hypergeometric share of them to its left half and the rest to its right half.
The leaves add up exactly, as if all blocks had been shuffled and cut into
shards, yet each leaf is computed from its own path alone.

NULL is a source of its own, last in order.  Rows with a size of 0 or NULL add
nothing and count as taken whenever their block is.  Repeated rows are separate
documents; which of two equal rows is taken is of no consequence.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from taskpulse.sources.tables import table_path

#: Words in a block, blocks in a shard.
BLOCK_SIZE = 1 << 18
SHARD_BLOCKS = 64
#: Up to so many draws (about 50 bytes each) are broadcast to the documents; more are joined by a shuffle.
BROADCAST_DRAWS = 1 << 18
SOURCE_WEIGHTS = (3, 1, 2)


def source_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Deal ``share`` of the total size by weight, no source above ``most`` times its own size.

    What a full source can't take is dealt to the others until all fit.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = float(most * sizes[k] if full else unit * weights[k])
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


def shard_quotas(quotas: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For one leaf of the splitting tree: each source's first draw in it, and how many follow."""
    count, first = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        room = int(count.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(count, room, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return first, count


def _keyed(seed: int, *columns) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _draws(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """One row per drawn block: its number ``draw`` within the source and the ``quota`` of a last, partial one."""
    order = Window.partitionBy("source_no").orderBy(_keyed(seed, "source_no", "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    ranked = blocks.join(sources, "source_no").select(
        "source_no", "block", "words", before.alias("before"), (F.row_number().over(order) - 1).alias("rank"),
        F.count("*").over(Window.partitionBy("source_no")).alias("blocks"), passes.alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("rest"))
    each = ranked.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "passes")))
    return each.filter("pass < passes OR before < rest").select(
        "source_no", "block", "pass", (F.col("pass") * F.col("blocks") + F.col("rank")).alias("draw"),
        F.when((F.col("pass") == F.col("passes")) & (F.col("before") + F.col("words") > F.col("rest")),
               F.col("rest") - F.col("before")).alias("quota"))


def _leaves(spark: SparkSession, quotas: dict[int, int], seed: int) -> DataFrame:
    """(source_no, draw, shard) for every draw, each shard computed on its own."""
    numbers, counts = list(quotas), list(quotas.values())
    shards = max(1, math.ceil(sum(counts) / SHARD_BLOCKS))

    def run(batches):
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quotas(counts, shards, shard, seed)
                yield pd.DataFrame({"source_no": numbers, "first": first, "last": first + count - 1, "shard": shard})[count > 0]

    leaves = spark.range(shards).mapInPandas(run, "source_no int, first long, last long, shard long")
    return leaves.select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("draw"))


def mixed(docs: DataFrame, size: Column, key: Column, source_column: str = "source",
          weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0,
          seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``share`` times the total size of ``docs``.

    Sources in code-point order get ``weights`` in turn.  Returns the drawn
    rows, (row, size, shard, place, pass) with the input row in ``row``, once for
    each time it is taken, in passes from 0 on; and the sources, (source, source_no, source_size,
    target).  Only one row per source passes through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"), _keyed(seed, key).alias("key"))
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(found))], share, most)
    sources = spark.createDataFrame(
        [(r["source"], k, n, t, max(1, math.ceil(n / BLOCK_SIZE))) for k, (r, n, t) in enumerate(zip(found, sizes, targets))],
        "source string, source_no int, source_size long, target double, blocks int")

    named = sources.select(F.col("source").alias("name"), "source_no", "blocks")
    rows = rows.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "key", "source_no", F.pmod("key", "blocks").cast("int").alias("block"))
    blocks = rows.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    draws = _draws(blocks, sources.drop("source", "blocks"), seed).checkpoint()
    quotas = {r["source_no"]: r["count"] for r in draws.groupBy("source_no").count().orderBy("source_no").collect()}
    draws = draws.join(_leaves(spark, quotas, seed), ["source_no", "draw"]).checkpoint()

    full = draws.filter("quota IS NULL")
    if sum(quotas.values()) <= BROADCAST_DRAWS:
        full = F.broadcast(full)
    whole = rows.join(full, ["source_no", "block"])
    order = Window.partitionBy("source_no", "block").orderBy("key", "size")
    partial = (rows.join(F.broadcast(draws.filter("quota IS NOT NULL")), ["source_no", "block"])  # one block per source
               .withColumn("through", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .filter("through - size / 2 <= quota"))
    place = _keyed(seed, "shard", "pass", "key").alias("place")
    drawn = whole.select("row", "size", "shard", place, "pass").union(partial.select("row", "size", "shard", place, "pass"))
    return drawn, sources.drop("blocks")


def n_words(text: str) -> Column:
    """How many runs of characters other than white space a text has; 0 for NULL."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.size(F.array_remove(F.split(trimmed, r"[\x20\x09-\x0D]+"), "")).cast("long")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", draw_column: str | None = None, **options) -> DataFrame:
    """The input columns of every drawn document, partitioned by shard and shuffled within it.

    ``draw_column`` adds a number that tells a document's draws apart.
    """
    drawn, _ = mixed(docs, n_words(text_column), F.col(id_column), source_column, **options)
    return drawn.repartition("shard").sortWithinPartitions("shard", "place").select(
        "row.*", *([F.col("pass").alias(draw_column)] if draw_column else []))


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document, and to which shards they go."""
    docs = spark.read.parquet(table_path(location, "documents"))
    docs = docs.select("doc_id", "source", n_words("text").alias("size"),
                       F.monotonically_increasing_id().alias("line")).checkpoint()
    drawn, sources = mixed(docs, F.col("size"), F.col("doc_id"))
    rows = docs.withColumn("taken", F.lit(0).cast("long")).withColumn("shard", F.lit(None).cast("long")).union(
        drawn.select("row.*", F.col("size").alias("taken"), "shard"))
    taken = rows.groupBy("doc_id", "source", "size", "line").agg(
        F.sum("taken").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
    sources = sources.withColumnRenamed("source", "name")
    return taken.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
