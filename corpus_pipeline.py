"""Turn the stored documents into packed training sequences.

Each stage reads all that its predecessor kept, and its result is stored under the shared
folder before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtline.llm.columns import unused_name
from courtline.llm.decontaminate import drop_contaminated
from courtline.llm.line_dedup import drop_repeated_passages
from courtline.llm.near_duplicates import drop_near_duplicates
from courtline.llm.packing import pack_documents
from courtline.llm.toxicity import drop_toxic
from courtline.sources.tables import read_table, store


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the stored labels, does not reject."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; `n_chars` follows the text.

    A document of which nothing is left goes; one that had no text before stays.
    """
    name = unused_name(docs, "_worded")
    worded = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    left = drop_repeated_passages(docs.withColumn(name, worded)).where(worded | ~F.col(name))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any phrase of the stored benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
