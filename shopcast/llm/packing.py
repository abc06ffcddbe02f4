"""Documents packed into training sequences of one length with hardly any padding.

Texts are tokenized where they lie and cut into pieces of at most one sequence. Which pieces
share a sequence is decided on the histogram of piece lengths alone, so the decision is as
small for a large corpus as for a small one: lengths are placed from longest to shortest, each
into the packs with the most room left, and only the number of packs of each pattern is kept.
The patterns are then joined back to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopcast.llm.common import batch_of, small_side, text_bytes
from shopcast.session import scratch_path

CACHED_WORDS = 1_000_000
ENDINGS = b".,;:!?%$#*&"  # punctuation that these vocabularies encode apart from letters and digits before it
TEXTS_AT_ONCE = 100
_encoders: dict[str, WordEncoder] = {}  # one for each vocabulary in a worker process, kept between tasks


class WordEncoder:
    """Token ids of texts, for vocabularies that ignore case and split at white space.

    Then a text's ids are those of its words in a row, and each distinct word is encoded once.
    New words are encoded together, kept apart by one of the vocabulary's special tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, mark = min(self.tokenizer.get_added_tokens_decoder().items())
        self.mark = mark.content
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encode words; one with punctuation at its end is put together from its two parts."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        parts = {}
        for word in words:
            stem = word.rstrip(ENDINGS)
            last = stem[-1:] if stem[-1:].isascii() else stem.decode().lower()[-1]
            if stem != word and b"<|" not in word and last.isalnum():
                parts[word] = stem, word[len(stem):]
        self._encode({p for pair in parts.values() for p in pair}.union(words.difference(parts)).difference(self.known))
        self.known.update((word, self.known[stem] + self.known[ending]) for word, (stem, ending) in parts.items())

    def _encode(self, words: set[bytes]) -> None:
        plain = [w for w in words if b"<|" not in w]
        for word in words.difference(plain):
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = np.array(ids, "<u4").tobytes()
        if plain:
            joined = self.mark.join(w.decode() for w in plain)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            marks, raw = 4 * np.flatnonzero(ids == self.mark_id), ids.tobytes()
            self.known.update(zip(plain, [raw[a:b] for a, b in zip([0, *(marks + 4).tolist()],
                                                                    [*marks.tolist(), len(raw)])]))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            # Special tokens are known in lower case only, so words that may hold one keep their case.
            words = [[w if b"<|" in w else w.lower() for w in t.split()] if b"<|" in t else t.lower().split()
                     for t in texts[i:i + TEXTS_AT_ONCE]]
            found = [list(map(self.known.get, w)) for w in words]
            missed = []
            for ws, f in zip(words, found):
                at = -1
                for _ in range(f.count(None)):
                    at = f.index(None, at + 1)
                    missed.append((f, at, ws[at]))
            self._learn({word for _, _, word in missed})
            for f, at, word in missed:
                f[at] = self.known[word]
            yield from map(b"".join, found)


def _pieces(vocabulary: str, size: int, end_id: int, with_ids: bool):
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())])
    end = end_id.to_bytes(4, "little")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, WordEncoder(vocabulary))
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for number, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    length = len(piece) // 4
                    rows.append((number, at // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length],
                                 piece if with_ids else None))
                    seen[length] += 1
            if rows:
                yield batch_of(schema, *zip(*rows))

    return split


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packing patterns ``(packs, lengths)`` for ``histogram`` (pieces of each length).

    Every pattern's lengths add up to ``size`` at most.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = {}  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in packs if r >= length), default=None)
            count, lengths = packs[room].pop() if room is not None else (left, [])
            if room is not None and not packs[room]:
                del packs[room]
            taken = min(count, left)
            if count > taken:
                packs.setdefault(room, []).append((count - taken, lengths))
            packs.setdefault((size if room is None else room) - length, []).append((taken, [*lengths, length]))
            left -= taken
    return [pack for group in packs.values() for pack in group]


def pack_slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, from rank, to rank, first sequence, offset)``: where pieces of a length go by rank."""
    slots, ranks, sequence = [], Counter(), 0
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], ranks[length] + packs, sequence, offset))
            ranks[length] += packs
            offset += length
        sequence += packs
    return slots


def packed(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
           end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document and its place in a sequence of ``size`` tokens.

    ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)``. ``vocabulary`` is
    the path of a tokenizers file, on every machine, that ignores case and white space. Each
    document ends with ``end_id``. ``ids`` holds the tokens as little-endian 32-bit numbers,
    null without ``with_ids``. Longer documents are cut every ``size`` tokens. A null or empty
    text is the end token alone; repeated rows are packed like any others; an empty table gives
    no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    (docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
     .mapInArrow(_pieces(vocabulary, size, end_id, with_ids),
                 "id long, start long, length int, ids_crc32 long, doc_tokens long, part int, nth long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    per_part = pieces.groupBy("part", "length").count()
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(pack_slots(shortest_pack_first(counts, size)), T.StructType(
        [T.StructField(n, T.LongType()) for n in ("slot_length", "from_rank", "to_rank", "first_sequence", "offset")]))
    before = per_part.selectExpr("part", "length",
                                 "sum(count) over (partition by length order by part) - count as before")
    ranked = (pieces.join(small_side(before), ["part", "length"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    # The slots depend on the patterns of at most `size` lengths, not on the number of documents.
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                        & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
            .select("id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset",
                    "ids"))
