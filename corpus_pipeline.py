"""From raw documents to training tokens, in stages.

Each stage takes the documents that the stage before it has kept and returns
those that it keeps, with the same columns. The last one returns tokens.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import (
    bpe_automaton,
    line_windows,
    quality_grades,
    semantic_decontamination,
    simhash_anchors,
)
from grantlens.llm.jobs import quality_ratings, read_table, vocabulary_file
from grantlens.session import stored


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text in ``own``, where new columns of the same names don't replace them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("own"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; NULL texts and texts without words are among them."""
    model = quality_grades.fit(docs, quality_ratings(read_table(spark, sf_dir, "labels")))
    kept = quality_grades.graded(_packed(docs), model).where("accepted")
    return kept.select("own.*", "text").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines or over 50 words that an earlier document has; drop what is left without text."""
    cut = line_windows.without_repetitions(_packed(docs))
    emptied = (F.col("n_removed_lines") > 0) & (F.trim("text") == "")
    kept = cut.where(~F.coalesce(emptied, F.lit(False))).select("own.*", "text", (F.col("n_removed_lines") > 0).alias("_cut"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("_cut"), F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Texts without words are one group."""
    groups = simhash_anchors.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items. Documents without text hold none."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return semantic_decontamination.without_leaks(docs, benchmark).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, n_tokens, round_trip): token ids, and whether they decode to the same text."""
    definition = vocabulary_file("byte_bpe_50k.json").decode()
    tokens = bpe_automaton.encode(docs.select("doc_id", "text"), definition)
    return tokens.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "round_trip")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; every stage is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
