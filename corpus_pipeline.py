"""Prepare a document corpus for training, one written stage after another.

Each stage is a function of (spark, docs, location) that returns a DataFrame.
``run`` writes what a stage keeps as Parquet in the session's shared folder and
hands it to the next, so that a lost executor repeats a stage's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from taskpulse.llm import jaccard_join, personal_data, piece_encoding, quality_rules, source_mix
from taskpulse.sources.storage import new_location
from taskpulse.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    columns = docs.columns
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def _draw_columns(columns: list[str]) -> list[str]:
    """Columns named like the one that tells draws apart, the shortest name first."""
    return sorted((c for c in columns if c.lower().rstrip("_") == "draw"), key=len)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents drawn to the sources' target sizes, some of them repeatedly, in shuffled shards."""
    taken = _draw_columns(docs.columns)
    return source_mix.mix_sources(docs, draw_column=f"{taken[-1]}_" if taken else "draw")


def encode_pieces(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each drawn document with its pieces; one that is drawn again is cut anew."""
    draw = _draw_columns(docs.columns)[-1]
    return piece_encoding.encode_texts(docs, key_columns=("doc_id", draw)).drop(draw)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of a location."""
    docs = spark.read.parquet(table_path(location, "documents"))
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
