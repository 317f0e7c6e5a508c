"""Link documents whose sets of word shingles overlap, and group them.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent``; a group is a connected component of links.  The result is
exact but for hash collisions of 64-bit shingle hashes.

1. Documents with equal sets are put together first; one of each goes on.
2. Sets that similar share some of their first shingles, in any order that all
   documents use.  Shingles that occur in many texts come last in it, so that a
   common passage doesn't bring its documents together.  A document that shares
   too few of them has no partner and drops out.
3. Documents that share such a shingle meet in the group of the smallest id
   among them.  There a signature tree finds the links (``signature_tree``).
   A large group is dealt out in parts: each part meets the group's first
   document, and what isn't linked to that one then meets every part.

Texts without words, and NULL texts, link with nothing.  Rows that share an id
count as one document; rows without an id keep a NULL component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from taskpulse.llm.components import connected_components
from taskpulse.llm.shingles import mix, shingle_set, texts_of
from taskpulse.llm.signature_tree import linked_components
from taskpulse.sources.storage import new_location
from taskpulse.sources.tables import table_path

#: Most shingles that are put last because they are frequent (8 bytes each, broadcast).
MAX_FREQUENT = 1 << 17
#: Shingles that one batch of texts is searched for repeats in, and shingles and documents of a part.
BATCH_SHINGLES = 1 << 21
PART_SHINGLES = 1 << 20
PART_DOCS = 1 << 10

#: One further shingle for so many of a set is looked at, and has to be shared.
SPARE = 20

KEY = ["n", "h1", "h2"]


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles found in most documents, ascending.

    Each batch reports the shingles that occur in two or more of its texts;
    one that is common in the corpus repeats within many batches.  The choice
    only changes how much work the join has, never its result.
    """
    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, count = np.unique(np.concatenate(sets), return_counts=True)
        found, count = found[count > 1], count[count > 1]
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(count)], ["shingle", "n"])

    def run(batches):
        sets, held = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for text in texts_of(batch.column(0)):
                sets.append(shingle_set(text, size))
                held += sets[-1].size
                if held > BATCH_SHINGLES:
                    yield repeated(sets)
                    sets, held = [np.empty(0, np.uint64)], 0
        yield repeated(sets)

    common = (texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .filter("n > 8").orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow())
    return np.sort(common.column(0).to_numpy().view(np.uint64))


def _contains(values: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    if not values.size:
        return np.zeros(tokens.size, bool)
    return values[np.minimum(np.searchsorted(values, tokens), values.size - 1)] == tokens


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(a.size for a in arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


def shingle_sketches(texts: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row of (id, text): the size ``n`` and a 128-bit key of its set, and its first shingles.

    ``rare`` and ``common`` hold the first ``n - ceil(n * percent / 100) + 1 +
    n // SPARE`` shingles, those of ``frequent`` last.  Two sets that link share
    at least ``1 + n // SPARE`` of these, with the smaller one's ``n``.
    """
    def run(batches):
        for batch in batches:
            sizes, first, second, rare, common = [], [], [], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in texts_of(batch.column("text")):
                tokens = shingle_set(text, size)
                count = tokens.size + -percent * tokens.size // 100 + 1 + tokens.size // SPARE if tokens.size else 0
                known = _contains(frequent, tokens)
                rare.append(tokens[~known][:count])
                common.append(tokens[known][:count - rare[-1].size])
                sizes.append(tokens.size)
                first.append(tokens.sum(dtype=np.uint64))
                second.append(mix(tokens).sum(dtype=np.uint64))
            keys = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), *keys, _lists(rare)[1:], _lists(common)[1:]],
                                  ["id", "n", "h1", "h2", "rare", "common"])

    return texts.mapInArrow(run, "id long, n long, h1 long, h2 long, rare array<long>, common array<long>")


def meeting_groups(sketches: DataFrame, first_of_set: DataFrame, percent: int) -> DataFrame:
    """(leader, id, n): documents that share a first shingle, named after the smallest id among them.

    Of equal sets only the document in ``first_of_set`` is returned.

    Sets can only link if the smaller one has at least ``percent`` of the
    larger one's size, so a block of documents with a common shingle falls
    apart wherever sizes leave a wider gap.
    """
    def exploded(column: str) -> DataFrame:
        return sketches.select("id", "n", F.explode(column).alias("shingle"))

    block = Window.partitionBy("shingle")
    by_size = block.orderBy("n")
    gap = F.coalesce(100 * F.lag("n").over(by_size) < percent * F.col("n"), F.lit(False))
    run = Window.partitionBy("shingle", "run")
    rare = (exploded("rare").withColumn("docs", F.count("*").over(block)).filter("docs > 1")
            .withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(by_size))
            .withColumn("leader", F.min("id").over(run)))
    # Frequent shingles are aggregated before the shuffle, by overlapping classes of size.
    size_class = F.floor(F.log("n") / math.log(100 / percent) + 1e-9)
    common = exploded("common").withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    leaders = common.groupBy("shingle", "class").agg(F.min("id").alias("leader"), F.count("*").alias("docs"))
    common = common.join(leaders.filter("docs > 1"), ["shingle", "class"])
    shared = rare.select("leader", "id", "n").union(common.select("leader", "id", "n"))
    met = shared.groupBy("leader", "id", "n").agg(F.count("*").alias("shared")).checkpoint()
    met = met.join(first_of_set.select("id"), "id", "left_semi")
    enough = 1 + F.floor(F.floor(F.col("n") * percent / 100) / SPARE)
    matched = met.groupBy("id", "n").agg(F.sum("shared").alias("shared")).filter(F.col("shared") >= enough)
    met = met.join(matched.select("id"), "id", "left_semi").select("leader", "id", "n").checkpoint()
    return met.join(met.groupBy("leader").count().filter("count > 1").select("leader"), "leader", "left_semi")


def _links(texts: DataFrame, members: DataFrame, keys: list[str], size: int, percent: int) -> DataFrame:
    """Links in each group of ``keys``: (keys, id, root) for documents in components of two or more.

    ``known`` is the smallest id that a document was found linked with before.
    """
    schema = ", ".join(f"{k} long" for k in keys) + ", id long, root long"

    def run(key, table):
        table = table.group_by("id").aggregate([("text", "min"), ("known", "min")])
        ids = table.column("id").to_numpy()
        sets = [shingle_set(text, size) for text in texts_of(table.column("text_min").combine_chunks())]
        _, before = np.unique(table.column("known_min").to_numpy(), return_inverse=True)
        part = linked_components(sets, percent, before)
        _, part = np.unique(part, return_inverse=True)
        root = np.full(part.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(root, part, ids)
        keep = (np.bincount(part) > 1)[part]
        return pa.table([pa.array([k.as_py()] * int(keep.sum()), pa.int64()) for k in key]
                        + [pa.array(ids[keep]), pa.array(root[part][keep])], [*keys, "id", "root"])

    return texts.join(members, "id").select(*keys, "id", "text", "known").groupBy(*keys).applyInArrow(run, schema)


def similar_links(texts: DataFrame, met: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (id, root) whose components are those of all links within the groups."""
    parts = F.ceil(F.greatest(F.sum("n") / PART_SHINGLES, F.count("*") / PART_DOCS)).cast("int")
    sized = met.join(met.groupBy("leader").agg(parts.alias("parts"), F.min("id").alias("first")), "leader")
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - F.lit(1).cast("long"))
    dealt = sized.select("leader", "id", "parts", F.col("id").alias("known"),
                         F.explode(F.when(F.col("id") == F.col("first"), everywhere).otherwise(F.array(own))).alias("part"))
    found = _links(texts, dealt, ["leader", "part"], size, percent).checkpoint()

    split = sized.filter("parts > 1")
    roots = found.groupBy("leader", "id").agg(F.min("root").alias("known"))
    split = split.join(roots, ["leader", "id"], "left").withColumn("known", F.coalesce("known", "id")).checkpoint()
    apart = split.filter("known != first")
    if apart.isEmpty():
        return found.select("id", "root")
    rest = apart.groupBy("leader").agg(parts.alias("rest_parts"))
    columns = ["leader", "id", "known"]
    rest_own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rest_parts"))
    rest_everywhere = F.sequence(F.lit(0).cast("long"), F.col("rest_parts") - F.lit(1).cast("long"))
    movers = apart.join(rest, "leader").select(*columns, rest_own.alias("rest"), F.explode(everywhere).alias("part"))
    hosts = split.join(rest, "leader").select(*columns, F.explode(rest_everywhere).alias("rest"), own.alias("part"))
    crossed = _links(texts, movers.union(hosts).distinct(), ["leader", "rest", "part"], size, percent)
    return found.select("id", "root").union(crossed.select("id", "root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    path = new_location(spark, "shingle-sketches")
    shingle_sketches(texts, frequent_shingles(texts, size), size, percent).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.filter("n > 0").groupBy(*KEY).agg(F.min("id").alias("id")).checkpoint()
    met = meeting_groups(sketches, classes, percent).checkpoint()
    components = connected_components(similar_links(texts, met, size, percent), "id", "root")
    classes = classes.join(components, "id", "left").select(*KEY, F.coalesce("component", "id").alias("component"))
    return sketches.join(classes, KEY, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = 5, percent: int = 80) -> DataFrame:
    """The input rows without near duplicates: of each group the document with the smallest id.

    Rows without an id can't be told apart and all stay.
    """
    first = near_duplicates(docs, id_column, text_column, size, percent).filter("id = component_id")
    named = docs.join(first.select(F.col("id").alias(id_column)).distinct(), id_column, "left_semi")
    return named.dropDuplicates([id_column]).unionByName(docs.filter(F.col(id_column).isNull()))


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word shingles, directly or through others."""
    docs = spark.read.parquet(table_path(location, "documents"))
    return near_duplicates(docs).withColumnRenamed("id", "doc_id").select("doc_id", "n_shingles", "component_id")
