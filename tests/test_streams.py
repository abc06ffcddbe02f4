"""Folder streams: results after a stop and restart equal the batch reports."""

import datetime as dt
import os
import tempfile

from shopcast.operators import folders as W
from shopcast.plans import watching

FOLDER = W.LANDING_FOLDER
SCHEMA = "listing_seq bigint, listed_at timestamp, path string, is_dir boolean, mtime_ms bigint, size_bytes bigint"


def _listing(seq, entries):
    at = dt.datetime(2024, 3, 4) + dt.timedelta(minutes=30 * seq)
    return [(seq, at, path, is_dir, m, s) for path, is_dir, m, s in entries]


def test_change_stream_restart_matches_batch(spark):
    f = FOLDER + "/a.csv"
    g = FOLDER + "/.g.swp"
    sub = FOLDER + "/sub/c.csv"
    parts = [
        _listing(1, [(f, False, 10, 1), (FOLDER + "/sub", True, 5, 0), (sub, False, 1, 1)]),
        _listing(2, [(f, False, 11, 1), (g, False, 3, 3)]),
        _listing(2, [(f, False, 11, 1), (g, False, 3, 3)]),   # the same listing delivered twice
        _listing(4, [(f, False, 11, 2)]),                      # listing 3 is missing; g vanished
        _listing(5, [(f, False, 11, 2), (g, False, 3, 3)]),    # g returns unchanged
        _listing(6, [(f, False, 12, 2), (g, False, 4, 3)]),
    ]
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, rows in enumerate(parts[:3]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    source = os.path.join(feed, "*")
    watching.landing_changes_stream(spark, feed, source=source, out=out, checkpoint=ck)
    for i, rows in enumerate(parts[3:], start=3):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    streamed = watching.landing_changes_stream(spark, feed, source=source, out=out, checkpoint=ck)
    everything = spark.read.parquet(source)
    expected = W.changes(everything)
    key = ["path", "listing_seq", "event", "mtime_ms", "size_bytes"]
    assert sorted(map(tuple, streamed.select(key).collect())) == sorted(map(tuple, expected.select(key).collect()))
    assert sorted((r["path"], r["listing_seq"], r["event"]) for r in expected.collect()) == [
        (g, 2, "created"), (g, 6, "modified"), (f, 1, "created"), (f, 2, "modified"), (f, 4, "modified"),
        (f, 6, "modified")]
    state = {r["path"]: r for r in W.folder_state(everything).collect()}
    assert state[f]["n_modified"] == 3 and state[f]["present"] and state[g]["first_seq"] == 2
    check = {r["listing_seq"]: r["status"] for r in W.listing_check(everything).collect()}
    assert check == {1: "ok", 2: "repeated", 3: "missing", 4: "ok", 5: "ok", 6: "ok"}


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{source}/watch_events.parquet").repartition(3).write.parquet(f"{folder}/watch_events.parquet")
    expected = sorted(map(tuple, watching.watch_event_report(spark, source).collect()))
    assert expected
    for place in (source, folder):
        assert sorted(map(tuple, watching.watch_event_stream(spark, place).collect())) == expected
