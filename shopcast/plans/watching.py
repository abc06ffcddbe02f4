"""Folder-watcher jobs: landing-folder arrivals, changes and state, listing checks, and the
watcher's event report -- as batch reports and as restartable streams.

The stream jobs read a table (or a folder that keeps receiving files) with the file stream
source, keep their progress and per-path state in a checkpoint below the shared work folder,
append to an output table, and return that table once the available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import folders as W
from shopcast.session import path_exists, scratch_path
from shopcast.sources.tables import read_table
from shopcast.streaming import folders as S


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_listings")


def landing_folder_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in the landing folder: first and last listing, latest version, changes, present."""
    return W.folder_state(listings(spark, folder))


def listing_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing number in range with its row and path counts; missing or repeated."""
    return W.listing_check(listings(spark, folder))


def watch_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Created and modified file events of the watched inbox, one per event id."""
    return W.watch_report(read_table(spark, folder, "watch_events"))


# --- streams ------------------------------------------------------------------------------

def stream_to_table(spark: SparkSession, stream: DataFrame, name: str, out: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Run ``stream`` over the available input into a Parquet table and read the table back."""
    base = scratch_path(spark, name)
    out = out or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    S.use_disk_state(spark)
    S.run_available(stream, out, checkpoint)
    return spark.read.parquet(out)


def table_stream(spark: SparkSession, folder: str, name: str, source: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` read as a stream, or the files arriving in ``source``."""
    if source is None:
        schema = read_table(spark, folder, name).schema
        return S.read_stream(spark, S.stream_path(folder, name), schema, files_per_batch)
    return S.read_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)


def listing_stream(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    return table_stream(spark, folder, "landing_listings", source)


def landing_arrivals_stream(spark: SparkSession, folder: str, source: str | None = None,
                            out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Arrival log of the landing folder as a stream: each file once, at its first listing."""
    return stream_to_table(spark, S.arrival_log(listing_stream(spark, folder, source)), "landing_arrivals", out,
                           checkpoint)


def landing_new_files(spark: SparkSession, folder: str, source: str | None = None,
                      out: str | None = None, checkpoint: str | None = None,
                      start_seq: int | None = None) -> DataFrame:
    """Files that appear after watching starts, each once, as a stream.

    Watching starts with the first listing, unless ``start_seq`` is given. It is kept with the
    checkpoint, so a restart starts from the same listing even if that is no longer there.
    """
    checkpoint = checkpoint or f"{scratch_path(spark, 'landing_new_files')}/checkpoint"
    kept = f"{checkpoint}/watching_since"
    if path_exists(spark, f"{kept}/_SUCCESS"):
        start_seq = spark.read.parquet(kept).first()[0]
    else:
        if start_seq is None:
            table = spark.read.parquet(source) if source else listings(spark, folder)
            start_seq = table.agg(F.min("listing_seq")).first()[0]
        spark.createDataFrame([(start_seq,)], "listing_seq long").write.mode("overwrite").parquet(kept)
    stream = S.arrival_log(listing_stream(spark, folder, source), after_seq=start_seq)
    return stream_to_table(spark, stream, "landing_new_files", out, checkpoint)


def landing_changes_stream(spark: SparkSession, folder: str, source: str | None = None,
                           out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Created and modified events of files in the landing folder, as a stream."""
    return stream_to_table(spark, S.change_log(listing_stream(spark, folder, source)), "landing_changes", out,
                           checkpoint)


def watch_event_stream(spark: SparkSession, folder: str, source: str | None = None,
                       out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The watcher's report kept up to date over the event feed, as a stream."""
    stream = table_stream(spark, folder, "watch_events", source)
    return stream_to_table(spark, S.watch_log(stream), "watch_events", out, checkpoint)


# --- SQL of the results (DuckDB) ----------------------------------------------------------------

_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (listing_seq, path) listing_seq, listed_at, path, mtime_ms, size_bytes
           FROM landing_listings
           WHERE NOT is_dir AND regexp_full_match(path, '{W.LANDING_FOLDER}/[^/]+'))
"""

LANDING_ARRIVALS_SQL = _FILES_SQL + """
SELECT path, arg_min(listing_seq, listing_seq) AS first_seq, arg_min(listed_at, listing_seq) AS first_listed_at,
       arg_min(mtime_ms, listing_seq) AS mtime_ms, arg_min(size_bytes, listing_seq) AS size_bytes
FROM f GROUP BY path
"""

LANDING_NEW_FILES_SQL = ("SELECT * FROM (" + LANDING_ARRIVALS_SQL + ") a "
                         "WHERE first_seq > (SELECT min(listing_seq) FROM landing_listings)")

LANDING_CHANGES_SQL = _FILES_SQL + """
, l AS (SELECT *, lag(mtime_ms) OVER w AS pm, lag(size_bytes) OVER w AS ps, row_number() OVER w AS rn
        FROM f WINDOW w AS (PARTITION BY path ORDER BY listing_seq))
SELECT path, listing_seq, CASE WHEN rn = 1 THEN 'created' ELSE 'modified' END AS event, mtime_ms, size_bytes
FROM l WHERE rn = 1 OR pm <> mtime_ms OR ps <> size_bytes
"""

LANDING_FOLDER_STATE_SQL = ("WITH c AS (" + LANDING_CHANGES_SQL + "), " + _FILES_SQL.strip()[5:] + """
, m AS (SELECT path, count(*) AS n_modified FROM c WHERE event = 'modified' GROUP BY path)
SELECT path, min(listing_seq) AS first_seq, max(listing_seq) AS last_seq,
       arg_max(mtime_ms, listing_seq) AS mtime_ms, arg_max(size_bytes, listing_seq) AS size_bytes,
       CAST(coalesce(max(m.n_modified), 0) AS BIGINT) AS n_modified,
       max(listing_seq) = (SELECT max(listing_seq) FROM landing_listings) AS present
FROM f LEFT JOIN m USING (path) GROUP BY path
""")

LISTING_SEQUENCE_CHECK_SQL = """
WITH r AS (SELECT range AS listing_seq FROM range((SELECT min(listing_seq) FROM landing_listings),
                                                  (SELECT max(listing_seq) FROM landing_listings) + 1)),
s AS (SELECT listing_seq, min(listed_at) AS listed_at, count(*) AS n_rows, count(DISTINCT path) AS n_paths
      FROM landing_listings GROUP BY listing_seq)
SELECT r.listing_seq, s.listed_at, coalesce(s.n_rows, 0)::BIGINT AS n_rows, coalesce(s.n_paths, 0)::BIGINT AS n_paths,
       CASE WHEN coalesce(s.n_rows, 0) = 0 THEN 'missing' WHEN s.n_rows > s.n_paths THEN 'repeated' ELSE 'ok' END
           AS status
FROM r LEFT JOIN s USING (listing_seq)
"""

WATCH_EVENT_REPORT_SQL = """
SELECT DISTINCT ON (event_id) event_id, event_time, event_type, src_path FROM watch_events
WHERE event_type IN ('created', 'modified') AND NOT is_directory
"""
