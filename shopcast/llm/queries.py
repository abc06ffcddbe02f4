"""The corpus operators applied to whole tables of a data folder.

Each job takes a session and a folder that holds its tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import (decontamination, exact_dedup, html_text, packing, phrases, piece_tokens, quality, repeats,
                          secrets, sharding, simhash, toxicity, whitening)
from shopcast.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies (4 of 64 bits, 4-word shingles)."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere."""
    return (repeats.without_repeats(read_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                    "kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from confirmed examples outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.filter(_fold(5) != 0)
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity(docs, known.filter("toxic = 1").select("doc_id"),
                                  docs.filter(_fold(5) != 0).select("doc_id"), prior)
    return (toxicity.toxicity_scores(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of identical texts and the one that stays."""
    return (exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from labels outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.filter(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return (packing.packed(read_table(spark, folder, "documents"), vocabulary_path(), with_ids=False)
            .withColumnRenamed("id", "doc_id").drop("ids"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extracted_pages(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot among 24 shards of nearly equal bytes."""
    return (sharding.balanced_shards(read_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain (five-word shingles, four fifths of the item)."""
    return (decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
            .withColumnRenamed("id", "doc_id").drop("check"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secrets.secret_spans(docs, secrets.fit_secrets(docs))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s["first"], s["last"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("spans", lambda s: s.kind != "network"))
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text they decode to."""
    vocabulary = piece_tokens.PieceVocabulary(vocabulary_path(PIECE_VOCABULARY))
    tokens = piece_tokens.encoded(read_table(spark, folder, "documents"), vocabulary)
    return piece_tokens.decoded(tokens, vocabulary).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the 16 main components of all distinct vectors, scaled to unit variance."""
    return whitening.whitened(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return phrases.collocations(read_table(spark, folder, "documents"))
