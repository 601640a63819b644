"""Turns raw documents into sharded training data.

Each stage takes (spark, docs, folder) and returns the documents for the next
one; ``folder`` holds the tables with labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrace.llm import jobs, near_duplicates, shards, source_mix, template_leaks, toxicity
from quadtrace.llm.tables import stored

MIX_ORDER = ("mix_position", "mix_place")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likely toxic, by a model fitted on the labelled ones; others stay."""
    model = toxicity.trained(docs, jobs.table(spark, folder, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also with other numbers, names or units."""
    return template_leaks.without_leaks(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's place in an order that interleaves the sources at their weights."""
    return source_mix.mixed(docs).select("row.*", *(F.col(c).alias(name) for c, name in zip(("position", "place"), MIX_ORDER)))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard and its place there; every shard holds its documents in the order of the mix."""
    return shards.sharded(docs, jobs.SHARDS, order=MIX_ORDER).select("row.*", F.col("shard").alias("shard"), "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
