"""Corpus jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrace.llm import collocations, language, line_runs, near_duplicates, neighbours, outliers, repeated_bytes, shards, source_mix, template_leaks, token_links, toxicity, warc

SHARDS = 40
ARCHIVE_DATE = "2026-05-04T00:00:00Z"  # pages carry no capture time of their own


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its block and its position when all sources are interleaved at their weights."""
    mix = source_mix.mixed(table(spark, folder, "documents"), keep=["doc_id", "source"])
    return mix.select("row.doc_id", "row.source", "block", "position", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 40 with nearly equal bytes, and its place in it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    placed = shards.sharded(docs, SHARDS)
    return placed.select(
        "row.doc_id",
        "size",
        F.crc32("row.text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remainder(id_col: str, n: int):
    """Splits documents for learning and testing by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % n


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw a third of the labels (``held_out``)."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.trained(docs, table(spark, folder, "labels"), ~held_out)
    scores = toxicity.scored(docs, model)
    predicted = F.when(F.col("score") >= toxicity.REJECT_SCORE, 1).otherwise(0)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "offending")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that never saw a quarter of them (``held_out``)."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = language.identified(docs, language.trained(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page as a WARC record and lists the records as read back from the archives."""
    records = warc.archived(table(spark, folder, "pages"), ARCHIVE_DATE)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, word for word or with other numbers, names or units."""
    return template_leaks.template_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once runs of lines that occurred before are deleted."""
    rest = line_runs.without_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))
    n_deleted = F.coalesce(F.size("deleted_lines"), F.lit(0))
    return rest.select("doc_id", F.greatest(n_deleted, F.lit(0)).alias("n_deleted"), "deleted_lines", F.octet_length("text").alias("kept_bytes"), F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier document already holds, and a digest of the rest."""
    rest = repeated_bytes.without_repeated_bytes(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by graph search."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it is kept, by plain limits and among its source's usual texts."""
    found = outliers.judged(table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_words", *outliers.RATES, "base_failed", "kept", "distance")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How every document's tokens of two tokenizers correspond, and how usual that is in the corpus.

    ``tokenizers`` is the folder of their files, by default the one TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [f"{tokenizers}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found, _ = token_links.aligned(table(spark, folder, "documents").select("doc_id", "text"), *files)
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
