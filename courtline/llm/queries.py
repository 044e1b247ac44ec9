"""Jobs over the stored `documents` and their companion tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import decontaminate, line_dedup, near_duplicates, packing, phrases, quality, repeats, secret_scan, simhash, toxicity
from courtline.sources.tables import read_table


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts per kind and as positions."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in 2,048-token training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and the digest of the rest."""
    return line_dedup.line_dedup_report(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in long strings that occur anywhere else."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict for every document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_report(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that close fingerprints form."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
