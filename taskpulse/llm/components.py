"""Connected components of a large graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """For each node ``id`` that can reach a smaller one, ``component``: the smallest it can reach.

    Alternates two steps until nothing changes: every node hands the smallest
    id it sees to its larger neighbours, then to its smaller ones.  Both only
    group and join edges, so a node with very many neighbours is aggregated
    before the shuffle and its join can be split.  Each round is checkpointed.
    """
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u != v").distinct().checkpoint())
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").filter("v != least").select("v", "least")
        edges = smaller.union(least).toDF("u", "v").distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            return edges.toDF("id", "component")
        before = after
