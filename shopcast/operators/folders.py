"""Folder watching from listings and raw watcher events.

A landing folder is observed as periodic listings (listing number, time, path, is_dir,
mtime, size). From them: the arrival of each file (its first listing), change events (its
(mtime, size) differing from its previous appearance), its current state, and a check that
no listing is missing or doubled. Raw watcher events reduce to the created/modified events
on files, one per event id.

Only files directly in the watched folder count (not sub-folders or the files in them), and
paths compare exactly. Rows equal in (listing, path) are copies of one listing entry.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The landing folder the listings describe.
LANDING_FOLDER = "/data/landing/store_uploads"
LISTING_KEYS = ["listing_seq", "path"]


def directly_in(folder: str, path: Column) -> Column:
    """Whether ``path`` is the folder, a slash and a name with no further slash."""
    return path.rlike("^" + re.escape(folder.rstrip("/")) + "/[^/]+$")


def folder_files(listings: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Listing rows of files directly in ``folder``, one per (listing, path)."""
    return (listings.where(~F.col("is_dir") & directly_in(folder, F.col("path")))
            .dropDuplicates(LISTING_KEYS)
            .select("listing_seq", "listed_at", "path", "mtime_ms", "size_bytes"))


def arrivals(listings: DataFrame, folder: str = LANDING_FOLDER, after_seq: int | None = None) -> DataFrame:
    """Each file at the first listing that shows it; with ``after_seq`` only files first shown
    after that listing (those present when watching started are left out)."""
    first = (folder_files(listings, folder).groupBy("path")
             .agg(F.min_by(F.struct("listing_seq", "listed_at", "mtime_ms", "size_bytes"), "listing_seq").alias("f")))
    out = first.select("path", F.col("f.listing_seq").alias("first_seq"), F.col("f.listed_at").alias("first_listed_at"),
                       F.col("f.mtime_ms").alias("mtime_ms"), F.col("f.size_bytes").alias("size_bytes"))
    return out if after_seq is None else out.where(F.col("first_seq") > F.lit(after_seq))


def changes(listings: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """'created' at a file's first listing, 'modified' whenever (mtime, size) differs from its
    previous appearance. The window holds one path's appearances, at most one per listing."""
    files = folder_files(listings, folder)
    w = Window.partitionBy("path").orderBy("listing_seq")
    prev_m, prev_s = F.lag("mtime_ms").over(w), F.lag("size_bytes").over(w)
    first = F.row_number().over(w) == 1
    event = (F.when(first, F.lit("created"))
             .when((prev_m != F.col("mtime_ms")) | (prev_s != F.col("size_bytes")), F.lit("modified")))
    return (files.select("path", "listing_seq", event.alias("event"), "mtime_ms", "size_bytes")
            .where(F.col("event").isNotNull()))


def folder_state(listings: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Per file: first and last listing, latest (mtime, size), modifications, still present."""
    last_listing = listings.agg(F.max("listing_seq")).first()[0]
    files = folder_files(listings, folder)
    per_path = files.groupBy("path").agg(
        F.min("listing_seq").alias("first_seq"), F.max("listing_seq").alias("last_seq"),
        F.max_by(F.struct("mtime_ms", "size_bytes"), "listing_seq").alias("last"))
    modified = (changes(listings, folder).where(F.col("event") == "modified")
                .groupBy("path").agg(F.count(F.lit(1)).alias("n_modified")))
    return (per_path.join(modified, "path", "left")
            .select("path", "first_seq", "last_seq", F.col("last.mtime_ms").alias("mtime_ms"),
                    F.col("last.size_bytes").alias("size_bytes"),
                    F.coalesce(F.col("n_modified"), F.lit(0)).cast("bigint").alias("n_modified"),
                    (F.col("last_seq") == F.lit(last_listing)).alias("present")))


def listing_check(listings: DataFrame) -> DataFrame:
    """One row per listing number from the first to the last, with missing and doubled ones."""
    spark = listings.sparkSession
    bounds = listings.agg(F.min("listing_seq"), F.max("listing_seq")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "listing_seq bigint, listed_at timestamp, n_rows bigint, "
                                         "n_paths bigint, status string")
    per_seq = listings.groupBy("listing_seq").agg(
        F.min("listed_at").alias("listed_at"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("path").alias("n_paths"))
    every = spark.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", "listing_seq")
    joined = every.join(per_seq, "listing_seq", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    n_paths = F.coalesce(F.col("n_paths"), F.lit(0)).cast("bigint")
    status = F.when(n_rows == 0, F.lit("missing")).when(n_rows > n_paths, F.lit("repeated")).otherwise(F.lit("ok"))
    return joined.select("listing_seq", "listed_at", n_rows.alias("n_rows"), n_paths.alias("n_paths"),
                         status.alias("status"))


def file_events(events: DataFrame) -> DataFrame:
    """Created and modified events on files, without folders, deleted or moved events."""
    return (events.where(F.col("event_type").isin("created", "modified") & ~F.col("is_directory"))
            .select("event_id", "event_time", "event_type", "src_path"))


def watch_report(events: DataFrame) -> DataFrame:
    """The watcher's report: one row per distinct event id of a file creation or change."""
    return file_events(events).dropDuplicates(["event_id"])
