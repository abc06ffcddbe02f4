"""Near-duplicate documents by SimHash: every pair of fingerprints within a bit distance.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints within ``radius``
bits agree on at least one of ``radius + 1`` fixed blocks of bits, so the comparison is dealt
out by block value: no close pair is lost and no task sees all fingerprints. What shares a
block value is compared exactly, tile against tile, with exclusive-or and bit counts; tiles
are sorted by population count, and tile pairs whose counts lie further apart than the radius
are skipped, since such fingerprints must differ in more bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of, cut, group_starts, row_keys, text_bytes, whole_groups, without_rows
from shopcast.llm.components import components, local_roots

TILE = 1024          # fingerprints on each side of one exclusive-or
BUCKET_TILE = 8192   # a block value with more fingerprints is split into tiles of this size for separate tasks
KEYS = ["block", "value", "tile_a", "tile_b"]


def fingerprint(text: bytes, width: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 values of all ``width``-word shingles; 0 if there are no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    spans = zip((e + 1 for e in ends), ends[width:]) if len(words) >= width else [(0, len(joined))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                 seed: int = 42) -> DataFrame:
    """``(id, check, fp)`` of every row: the fingerprint as a signed long, and a hash of id and text."""
    schema = pa.schema([("id", pa.int64()), ("check", pa.int64()), ("fp", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), width, seed) for t in batch.column(2)], dtype=np.uint64)
            yield batch_of(schema, batch.column(0), batch.column(1), values.view(np.int64))

    return (row_keys(docs, id_col, text_col).select("given_id", "check", text_bytes("text").alias("text"))
            .mapInArrow(scan, "id long, check long, fp long"))


def close_pairs(x: np.ndarray, y: np.ndarray | None, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within ``radius`` bits, tile by tile; both sides sorted by bit count.

    Without ``y``, pairs within ``x``.
    """
    other = x if y is None else y
    n_x, n_o = np.bitwise_count(x).astype(int), np.bitwise_count(other).astype(int)
    for i in range(0, len(x), TILE):
        low, high = n_x[i], n_x[min(i + TILE, len(x)) - 1]
        for j in range(i if y is None else 0, len(other), TILE):
            if n_o[j] - high > radius or low - n_o[min(j + TILE, len(other)) - 1] > radius:
                continue
            near = np.bitwise_count(x[i:i + TILE, None] ^ other[None, j:j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if y is None and i == j else near)
            yield a + i, b + j


def _link_tiles(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, KEYS, 50_000):
            fps = table.column("fp").to_numpy().view(np.uint64)
            own, tile_a, tile_b = (table.column(k).to_numpy() for k in ("own", "tile_a", "tile_b"))
            starts = group_starts(table, KEYS)
            a, b = [], []
            for s, e in zip(starts, [*starts[1:], len(fps)]):
                if e - s < 2:
                    continue
                x, rows, split = fps[s:e], np.arange(e - s), tile_a[s] != tile_b[s]
                left = rows[own[s:e] == tile_a[s]] if split else rows
                right = rows[own[s:e] == tile_b[s]] if split else rows
                roots = rows.copy()
                for i, j in close_pairs(x[left], x[right] if split else None, radius):
                    roots = local_roots(len(x), left[i], right[j], roots)
                linked = np.flatnonzero(roots != rows)
                if len(linked):
                    a.append(x[linked])
                    b.append(x[roots[linked]])
            if a:
                yield batch_of(schema, np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64))

    return link


def close_links(fps: DataFrame, radius: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect what pairs of ``fps(fp)`` within ``radius`` bits connect.

    ``fps`` has no repeated values. Every task returns a forest, not all its pairs, so a large
    group of near copies gives a few edges for each member.
    """
    bounds = np.linspace(0, 64, radius + 2).round().astype(int)
    masks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(bounds, bounds[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                       .alias("block", "value"))
    crowded = (dealt.groupBy("block", "value").count().filter(F.col("count") > BUCKET_TILE)
               .select("block", "value", F.ceil(F.col("count") / BUCKET_TILE).cast("int").alias("tiles")))
    tiled = (dealt.join(crowded, ["block", "value"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", F.pmod(F.hash("fp"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("block", "value", F.least("own", "other").alias("tile_a"),
                     F.greatest("own", "other").alias("tile_b"), "own", "fp"))
    return (tiled.repartition(*KEYS).sortWithinPartitions(*KEYS, F.bit_count("fp"))
            .mapInArrow(_link_tiles(radius), "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                   radius: int = 4, seed: int = 42) -> DataFrame:
    """``(id, check, fp, component_id)`` of every row: the smallest id reachable over close fingerprints.

    A null text counts as empty, and an empty text has fingerprint 0 and is linked like any
    other. Repeated rows all appear and share a component. A null id is never the smallest; a
    component of null ids alone has a null ``component_id``. Other columns are not read.
    """
    marked = cut(fingerprints(docs, id_col, text_col, width, seed))
    first = cut(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = components(close_links(first.select("fp"), radius))
    placed = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # A plain table, so that Spark can split the rows of a frequent fingerprint over tasks.
    of_fp = cut(placed.join(lowest, "root").select("fp", "component_id"))
    return marked.join(of_fp, "fp").select("id", "check", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            **settings) -> DataFrame:
    """``docs`` with the row of the smallest id of each group, all columns kept.

    Rows without an id stay, as do all rows of a group that share its smallest id. Where an id
    stands for several texts, each is judged by its own group.
    """
    groups = simhash_groups(docs, id_col, text_col, **settings)
    return without_rows(docs, cut(groups.filter("id <> component_id").select("id", "check").distinct()), id_col, text_col)
