"""From raw documents to training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.llm import decontamination, exact_dedup, packing, quality, simhash
from shopcast.llm.queries import vocabulary_path
from shopcast.session import scratch_path
from shopcast.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from all labels, accept."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(docs["text"], model) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the largest id, for each distinct text."""
    return exact_dedup.without_duplicates(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near copies; those without an id stay."""
    return simhash.without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contained(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their tokens and places in sequences of 2,048 tokens."""
    return packing.packed(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", unlike_documents),
    ("benchmark items", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
