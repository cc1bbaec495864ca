"""Ready-to-run text jobs over a folder with the tables documents, labels, pages and benchmark.

Jobs that encode text take the folder of vocabulary files; it defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import (
    bpe_automaton,
    licence_rules,
    line_windows,
    page_text,
    quality_grades,
    semantic_decontamination,
    simhash_anchors,
    source_divergence,
    token_fertility,
    toxicity_neighbours,
    warc_archives,
)
from grantlens.session import checkpoint_root, fresh_folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def quality_ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for poor text, 1 for good but toxic text, 2 for good text; NULL where a label is missing."""
    good, toxic = F.col("quality") == 1, F.col("toxic") == 1
    return labels.select("doc_id", F.when(~good, 0).when(good & toxic, 1).when(good & ~toxic, 2).alias("grade"))


def run_quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is accepted for training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality_grades.fit(docs, quality_ratings(read_table(spark, base_dir, "labels")))
    return quality_grades.graded(docs, model).drop("text")


def run_token_fertility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, line and token measures of every document, and whether its tokens look like its language's."""
    return token_fertility.judged(
        read_table(spark, base_dir, "documents"), vocabulary_file("piece_bpe_32k.model")
    )


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or reworded."""
    return semantic_decontamination.leaks(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def run_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines of three-line windows that occur earlier."""
    return line_windows.without_repetitions(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def run_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    definition = vocabulary_file("byte_bpe_50k.json").decode()
    return bpe_automaton.round_trip_digests(read_table(spark, base_dir, "documents"), definition)


def run_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_anchors.near_duplicates(read_table(spark, base_dir, "documents"))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never serves as an example."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scores = toxicity_neighbours.scored(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def run_licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated or quoted in every document."""
    return licence_rules.scanned(read_table(spark, base_dir, "documents"))


def run_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extracted(read_table(spark, base_dir, "pages"))


def run_warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back: size and digest of each, and which page it repeats."""
    pages = read_table(spark, base_dir, "pages")
    kind = pages.schema["page_id"].dataType.simpleString()
    folder = fresh_folder(spark, "web-archives")
    warc_archives.write_pages(pages, folder)
    return warc_archives.records(spark, folder).select(
        warc_archives.page_id(F.col("record_id"), kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc_archives.page_id(F.col("refers_to"), kind).alias("refers_to"),
        "intact",
    )


def run_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.audited(read_table(spark, base_dir, "documents"))
