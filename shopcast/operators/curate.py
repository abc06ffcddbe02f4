"""A curated daily table: one row per store day, re-exports upserted over earlier copies.

Each extract is one load. Rows are ranked by (load number, file, row index in the file), so
a later load wins over an earlier one and, within one extract, the copy written later (a
backfilled correction) wins over the earlier one. The upsert is one aggregate per key with
``max_by``; its partial step runs before the shuffle, so repeats collapse map-side. Every
merge writes a new version folder, which keeps the previous version readable until the new
one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.session import path_exists

KEYS = ["Store", "Date"]


def tag_load(extract: DataFrame, load_no: int) -> DataFrame:
    """The extract's rows with their load number and stored position."""
    return extract.select("*", F.lit(load_no).cast("long").alias("load_no"),
                          F.col("_metadata.file_path").alias("source_file"),
                          F.col("_metadata.row_index").alias("source_row"))


def latest_copies(rows: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per key: the copy with the highest (load_no, source_file, source_row), and how
    many copies and distinct versions of the key were seen.

    ``_known`` holds the digests of versions seen in earlier loads, null in rows of the new one.
    """
    values = [c for c in rows.columns if c not in (*keys, "_seen", "_known")]
    order = F.struct("load_no", "source_file", "source_row")
    version = F.when(F.col("_known").isNull(), F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in values if c not in
                                                                               ("load_no", "source_file", "source_row")]))))
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_last"), F.sum("_seen").alias("n_copies"),
                                  F.first("_known", ignorenulls=True).alias("_known"), F.collect_set(version).alias("_new"))
    versions = F.array_union(F.coalesce("_known", F.array().cast("array<bigint>")), F.col("_new"))
    return (agg.select(*keys, "_last.*", "n_copies", versions.alias("versions"))
            .withColumn("n_versions", F.size("versions").cast("bigint")))


def upsert(spark: SparkSession, extract: DataFrame, root: str, keys: list[str] = KEYS) -> tuple[DataFrame, int]:
    """Merge ``extract`` into the curated table under ``root``; returns the new version and its
    number. The curated table's own copies take part with their recorded positions."""
    last, complete = 0, 0  # a merge that broke off leaves a version without its success mark
    while path_exists(spark, f"{root}/v={last + 1}"):
        last += 1
        complete = last if path_exists(spark, f"{root}/v={last}/_SUCCESS") else complete
    rows = tag_load(extract, last + 1).withColumns(
        {"_seen": F.lit(1).cast("bigint"), "_known": F.lit(None).cast("array<bigint>")})
    if complete:
        current = (spark.read.parquet(f"{root}/v={complete}").drop("n_versions")
                   .withColumnsRenamed({"n_copies": "_seen", "versions": "_known"}))
        rows = current.unionByName(rows)
    merged = latest_copies(rows, keys)
    target = f"{root}/v={last + 1}"
    merged.write.parquet(target)
    return spark.read.parquet(target), last + 1
