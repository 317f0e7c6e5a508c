"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Vectors are dealt to shards of bounded size.  In a shard each tree is a sorted
array of long bit strings, one bit for the side of a random plane on which a
vector lies.  A query looks up its own string in every tree.  Starting from the
longest common prefix it shortens the prefix in all trees at once, until enough
different vectors match; these are compared exactly.  A query for which too few
match, as in a shard of about 50 ``k`` vectors or fewer, is compared with the
whole shard.  Every query meets every shard, in blocks, so recall doesn't depend
on the number of vectors.

Planes see directions only, but a long vector can have a large product at a wide
angle.  So the longest vectors of a shard are candidates of every query.

Vectors that are NULL, zero or of zero length, or hold a NULL or non-finite
component, take no part.  Vectors of different lengths never meet.  Rows that
share an id count as one vector, with their best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from taskpulse.sources.tables import table_path

SHARD_ROWS = 1 << 15
BLOCK_QUERIES = 1 << 14
TREES = 128
BITS = 24
#: Ascend until the trees together give so many entries for each vector of the shard.
ENTRIES_SHARE = 0.6
#: They must also hold so many of the shard's vectors, as a few copies of a vector match in every tree.
VECTORS_SHARE = 0.3
#: Share of a shard, longest vectors first, that every query is compared with.
LONGEST_SHARE = 0.05
SEED = 11


class Forest:
    """Sorted hash strings of a shard's vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.longest = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")[:math.ceil(LONGEST_SHARE * len(vectors))]
        planes = np.random.default_rng(SEED).standard_normal((TREES, vectors.shape[1], BITS))
        self.planes = planes
        self.order, self.strings = [], []
        for tree in planes:
            strings = self.hashed(vectors, tree)
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])

    @staticmethod
    def hashed(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, k: int):
        """(query, positions) of the vectors that share the query's longest sufficient prefix in any tree."""
        n = len(self.vectors)
        entries, different = max(ENTRIES_SHARE * n, 50 * k), max(VECTORS_SHARE * n, 50 * k)
        strings = np.array([self.hashed(queries, tree) for tree in self.planes])
        open_ = np.arange(len(queries) if different < n else 0)
        for cut in range(BITS):
            if not open_.size:
                break
            prefix = strings[:, open_] >> cut
            low = np.array([np.searchsorted(s, p << cut) for s, p in zip(self.strings, prefix)])
            high = np.array([np.searchsorted(s, (p + 1) << cut) for s, p in zip(self.strings, prefix)])
            left = np.ones(len(open_), bool)
            for at in np.flatnonzero((high - low).sum(axis=0) >= entries):
                found = np.zeros(n, bool)
                for order, a, b in zip(self.order, low[:, at], high[:, at]):
                    found[order[a:b]] = True
                if np.count_nonzero(found) > different:  # one may be the query itself
                    left[at] = False
                    found[self.longest] = True
                    yield open_[at], np.flatnonzero(found)
            open_ = open_[left]
        for query in open_ if different < n else range(len(queries)):
            yield query, np.arange(n)


def nearest_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query id, id, score) of up to ``k`` nearest other vectors found for each query; ties go to the smaller id."""
    for at, near in Forest(vectors).candidates(queries, k):
        own, query = query_ids[at], queries[at]
        near = near[ids[near] != own]
        score = vectors[near] @ query
        if near.size > k:  # leave some room for rounding, which differs between places in a matrix
            near = near[score >= np.partition(score, -k)[-k] - 1e-9 * max(1.0, np.abs(score).max())]
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        yield own, ids[near][best], score[best]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for each query row."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id IS NOT NULL").filter(_usable(F.col("vector")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(asking / BLOCK_QUERIES))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    length = F.size("vector").alias("length")
    held = rows.select(length, dealt(shards).alias("shard"), each(blocks).alias("block"), "id", "vector", F.lit(False).alias("asks"))
    asked = rows.filter("asks").select(length, each(shards).alias("shard"), dealt(blocks).alias("block"), "id", "vector", "asks")

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [] if asks.all() else list(nearest_in_shard(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k))
        none = np.empty(0, np.int64)
        return pa.table({
            "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64) if found else none,
            "vec_id": np.concatenate([none, *(i for _, i, _ in found)]),
            "score": np.concatenate([none.astype(float), *(s for _, _, s in found)])})

    found = held.union(asked).groupBy("length", "shard", "block").applyInArrow(run, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return nearest_vectors(spark.read.parquet(table_path(location, "embeddings")), F.col("vec_id") % 20 == 0)
