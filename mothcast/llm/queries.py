"""Queries over whole tables of a folder, each a call of one operator with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mothcast.llm import (
    decontamination,
    fill_in_middle,
    html_text,
    license_scan,
    line_dedup,
    mixing,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; three-word shingles link at two or fewer differing bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the rule cascade's verdict on every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model of the labelled ones that are not held out."""
    return quality_classifier.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, one row each."""
    return license_scan.summarise(license_scan.scan_licenses(_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix at the sources' target weights takes of every document."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place has too."""
    cleaned = line_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of benchmark passages in every document."""
    return decontamination.report_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after the fill-in-the-middle transformation, and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language of the documents."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
