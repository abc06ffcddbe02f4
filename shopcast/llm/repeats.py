"""Repeated passages across a corpus, found in enhanced suffix arrays that tasks can hold.

Every string of ``length`` bytes picks one of its own short byte windows, the one with the
smallest hash, as its anchor. Equal strings pick equal anchors, so the strings are dealt out by
anchor and no repeat is split over two tasks. Nearly all anchors occur once and end there.

For the others, the text around each anchor is fetched and the strings of one anchor are
sorted in a suffix array with its common-prefix lengths. One scan with a stack turns that into
the tree of common-prefix intervals. An interval whose members are preceded by different bytes
is a maximal repeat, and all its members are the occurrences.

Text around an anchor that is identical in many places is looked at once, with its number of
copies. An anchor that still has too many different surroundings for one task is counted
instead: its strings are grouped by a 128-bit digest over all machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of, cut, row_keys, text_bytes, whole_groups
from shopcast.session import scratch_path

GRAM = 64              # bytes of an anchor
SLAB_BITS = 17         # strings hashed at once, as a power of two
CROWD = 2000           # different surroundings of one anchor that go to one suffix array
CHUNK_ROWS = 500       # surroundings from which a suffix array of several anchors is full

RUN_SCHEMA = pa.schema([("anchor", pa.int64()), ("context", pa.binary()), ("id", pa.int64()), ("check", pa.int64()),
                        ("start", pa.int32()), ("n", pa.int32())])


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A well mixed hash of the ``gram`` bytes (a power of two) at every position."""
    h, k, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while k < gram:
        h = h[:-k] * np.uint64(factor) + h[k:]
        k, factor = 2 * k, factor * factor % (1 << 64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share an anchor: ``(anchor, text number, position, strings)``.

    ``data`` holds the texts end to end, ``bounds`` where each begins and the last ends.
    """
    gram = min(GRAM, 1 << (max(length // 2, 1).bit_length() - 1))
    mask = np.uint64((1 << (SLAB_BITS + 1)) - 1)
    for low in range(int(bounds[0]), int(bounds[-1]) - length + 1, 1 << SLAB_BITS):
        high = min(low + (1 << SLAB_BITS), int(bounds[-1]) - length + 1)
        hashes = _gram_hashes(data[low:high + length - 1], gram)
        keys = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
        best = _window_minima(keys, length - gram + 1)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.clip(bounds, low, high)))
        whole = np.flatnonzero(np.arange(low, high) + length <= bounds[text + 1])
        if not len(whole):
            continue
        best, text = best[whole], text[whole]
        new = np.ones(len(whole), dtype=bool)
        new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        yield ((best[first] >> np.uint64(SLAB_BITS + 1)).astype(np.int64), text[first], whole[first] + low,
               np.diff(first, append=len(whole)))


def _scan(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(int)
            if bounds[-1] - bounds[0] < length:
                continue
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            view = memoryview(data)
            ids, checks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for anchor, text, at, n in anchor_runs(data, bounds, length):
                context = [xxhash.xxh3_128_digest(view[a:b])
                           for a, b in zip(at.tolist(), (at + n + length - 1).tolist())]
                yield batch_of(RUN_SCHEMA, anchor, context, ids[text], checks[text], at - bounds[text], n)

    return scan


def suffix_order(data: np.ndarray, places: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` sorted by the bytes that follow, and each neighbouring pair's common prefix.

    ``room`` says how many bytes from each place still belong to its text. Ranks of prefixes are
    joined to ranks of prefixes a few times as long until those cover the longest text.
    """
    longest = int(room.max())
    padded = np.concatenate([data, np.zeros(4 * longest + 16, np.uint8)])
    n = len(data) + 2 * longest + 8
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + n]
    rank = np.unique(first, return_inverse=True)[1].astype(np.uint32)
    levels, k = [(8, rank)], 8
    bits = np.uint64(n.bit_length())
    joined = 64 // int(bits)  # ranks that fit one key
    while k < longest:
        key = rank.astype(np.uint64)
        for i in range(1, joined):
            key <<= bits
            key[:-i * k] |= rank[i * k:]
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint32)
        k *= joined
        levels.append((k, rank))
    by = np.argsort(rank[places], kind="stable")
    order = places[by]
    a, b = order[:-1].copy(), order[1:].copy()
    top = len(data) + longest
    for k, rank in reversed(levels):
        for _ in range(joined - 1):
            same = (rank[a] == rank[b]) * k
            a, b = np.minimum(a + same, top), np.minimum(b + same, top)
    for _ in range(7):
        same = padded[a] == padded[b]
        a, b = a + same, b + same
    return by, np.minimum(a - order[:-1], np.minimum(room[by][:-1], room[by][1:]))


def prefix_intervals(lcp: np.ndarray, before: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Maximal repeats ``(first, last, bytes)`` of a suffix array, those inside others first.

    One stack scan over the common-prefix lengths of at least ``length`` builds the interval
    tree. ``before`` counts changes of the preceding byte along the array: an interval without
    one extends to the left as a whole, so a longer repeat stands for it.
    """
    found = []
    long = np.flatnonzero(lcp >= length)
    for part in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1):
        if not len(part):
            continue
        stack: list[tuple[int, int]] = []  # left end, common prefix
        for i, size in zip([*part.tolist(), int(part[-1]) + 1], [*lcp[part].tolist(), 0]):
            left = i
            while stack and stack[-1][1] > size:
                left, inner = stack.pop()
                if before[i] > before[left]:
                    found.append((left, i, inner))
            if size and (not stack or stack[-1][1] < size):
                stack.append((left, size))
    return found


def maximal_repeats(texts: list[bytes], starts: np.ndarray, length: int):
    """Suffix places of ``texts`` and the maximal repeats among them.

    Returns each place's text number and offset in sorted order, and the intervals over that
    order. Only the first ``starts[i]`` offsets of a text count as places. The start of a text
    counts as preceded by a byte of its own.
    """
    sizes = np.array([len(t) for t in texts])
    # A byte that UTF-8 never contains ends each text, so texts that end alike are sorted next to each other.
    base = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    text = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    by, lcp = suffix_order(data, base[text] + offset, sizes[text] - offset)
    text, offset = text[by], offset[by]
    left = np.where(offset > 0, data[base[text] + offset - 1].astype(int), -1 - np.arange(len(text)))
    return text, offset, prefix_intervals(lcp, np.concatenate([[0], np.cumsum(left[1:] != left[:-1])]), length)


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans without overlap or touching ends that cover the same places."""
    by = np.argsort(first, kind="stable")
    first, reach = first[by], np.maximum.accumulate(last[by])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
    return first[new], reach[np.concatenate([new[1:] - 1, [len(first) - 1]])]


SPAN_SCHEMA = pa.schema([("context", pa.binary()), ("first", pa.int32()), ("last", pa.int32())])


def _suffix_spans(length: int):
    """Spans of each context that maximal repeats cover."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], CHUNK_ROWS):
            texts = table.column("bytes").to_pylist()
            text, offset, repeats = maximal_repeats(texts, table.column("n").to_numpy(), length)
            reach = np.zeros(len(text), dtype=int)
            for first, last, size in reversed(repeats):  # outer intervals first, longer ones over them
                np.maximum(reach[first:last + 1], size, out=reach[first:last + 1])
            hit = np.flatnonzero(reach)
            if not len(hit):
                continue
            base = text[hit] * (1 << 32)  # keeps the spans of different contexts apart
            first, last = merged(base + offset[hit], base + offset[hit] + reach[hit])
            digests = table.column("context").to_pylist()
            yield batch_of(SPAN_SCHEMA, [digests[i] for i in (first >> 32)], first & 0xFFFFFFFF, last & 0xFFFFFFFF)

    return find


def _strings(length: int):
    """A digest of every string of ``length`` bytes in each context."""
    schema = pa.schema([("string", pa.binary()), ("context", pa.binary()), ("first", pa.int32())])

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for context, n, text in zip(*(batch.column(k).to_pylist() for k in ("context", "n", "bytes"))):
                yield batch_of(schema, [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(n)], [context] * n,
                               range(n))

    return cut_up


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``(id, check, spans)``: byte spans covered by repeats of at least ``length`` bytes.

    The spans of a row can overlap. Rows without repeats are left out.
    """
    spark = docs.sparkSession
    rows = row_keys(docs, id_col, text_col).withColumn("text", text_bytes("text"))
    path = scratch_path(spark, "anchors")
    (rows.select("id", "check", "text")
     .mapInArrow(_scan(length), "anchor long, context binary, id long, check long, start int, n int")
     .write.option("compression", "zstd").parquet(path))
    runs = spark.read.parquet(path)
    # Both sides of the joins on anchors and contexts are plain tables, so Spark can split a frequent one.
    again = cut(runs.groupBy("anchor").count().filter("count > 1").select("anchor"))
    path = scratch_path(spark, "repeated-anchors")
    runs.join(again, "anchor", "left_semi").write.option("compression", "zstd").parquet(path)
    runs = spark.read.parquet(path)

    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("copies"),
                                                     F.min(F.struct("id", "check", "start", "n")).alias("at"))
    varied = contexts.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = (contexts.join(varied, "anchor").groupBy("at.id", "at.check")
              .agg(F.collect_list(F.struct("anchor", "context", "kinds", "at.start", "at.n")).alias("wanted")))
    pieces = (rows.select("id", "check", "text").join(wanted, ["id", "check"])
              .select(F.explode(F.transform("wanted", lambda w: F.struct(
                  w.anchor.alias("anchor"), w.context.alias("context"), w.kinds.alias("kinds"), w.n.alias("n"),
                  F.substring(F.col("text"), w.start + 1, w.n + (length - 1)).alias("bytes")))).alias("piece"))
              .select("piece.*"))
    path = scratch_path(spark, "surroundings")
    pieces.write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    sorted_out = (pieces.filter(F.col("kinds") <= CROWD).select("anchor", "context", "n", "bytes")
                  .repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(_suffix_spans(length), "context binary, first int, last int"))
    strings = (pieces.filter(F.col("kinds") > CROWD).select("context", "n", "bytes")
               .mapInArrow(_strings(length), "string binary, context binary, first int"))
    counted = (strings.join(strings.groupBy("string").count().filter("count > 1"), "string", "left_semi")
               .select("context", "first", (F.col("first") + length).alias("last")))
    copied = contexts.filter("copies > 1").select("context", F.lit(0).alias("first"),
                                                  (F.col("at.n") + (length - 1)).alias("last"))
    covered = cut(sorted_out.union(counted).union(copied).groupBy("context")
                  .agg(F.collect_list(F.struct("first", "last")).alias("parts")))
    return (runs.join(covered, "context")
            .select("id", "check", F.transform("parts", lambda p: F.struct(
                (p.first + F.col("start")).alias("first"), (p.last + F.col("start")).alias("last"))).alias("parts"))
            .groupBy("id", "check").agg(F.flatten(F.collect_list("parts")).alias("spans")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                        ("kept_sha256", pa.string())])
    for batch in batches:
        out = []
        for number, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            gone = []
            kept = text
            if spans.is_valid and len(spans):
                first, last = merged(*(spans.values.field(i).to_numpy() for i in (0, 1)))
                gone = [{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())]
                kept = b"".join(text[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(text)]))
            out.append((number, kept, len(text), len(text) - len(kept), gone, hashlib.sha256(kept).hexdigest()))
        yield batch_of(schema, *zip(*out))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every row's text without each byte that a repeated string of ``length`` bytes covers.

    ``(id, text, n_bytes, n_removed, removed, kept_sha256)``; ``text`` holds the bytes left over
    (a cut may fall inside a character) and ``removed`` the spans taken out. Strings count as
    repeated if they start at any second place, in the same text or another one, and never
    reach across texts. A null text counts as empty. Repeated rows repeat each other's text.
    Other columns are not read.
    """
    rows = row_keys(docs, id_col, text_col).withColumn("text", text_bytes("text"))
    return (rows.join(repeated_spans(docs, id_col, text_col, length), ["id", "check"], "left")
            .select("given_id", "text", "spans")
            .mapInArrow(_remove, "id long, text binary, n_bytes long, n_removed long, "
                                 "removed array<struct<first: int, last: int>>, kept_sha256 string"))
