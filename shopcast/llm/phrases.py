"""Phrases whose words occur together more often than chance, for each language.

Word sequences are counted by 64-bit Rabin-Karp fingerprints, taken from prefix sums over whole
batches of text, so that a count costs a few bytes of shuffle. A sequence can only be frequent
if both sequences one word shorter are, so each length is counted among the survivors of the last.
In a closing pass every task looks up where it saw the frequent fingerprints, reads the words at
one such place, checks the others against them and adds up phrases by their words, which also
tells apart phrases that share a fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.llm.common import batch_of, cut, small_side, text_bytes

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
SPACES = b" \t"
PORTION = 2_000_000   # bytes of text hashed together
BASE = 0x9E3779B97F4A7C15
SCRAMBLE = 0xD6E8FEB86659FD93
COUNTED_BITS = 40     # leading bits of a fingerprint that are counted; chance repeats only add work later on
SIEVE_BITS = 27       # the sieve of frequent fingerprints has 2 ** 27 bits, 16 MB, however large the corpus

_break = re.compile(b"[" + re.escape(BREAKS) + b"]")
_kind = np.zeros(256, np.uint8)
_kind[list(SPACES)] = 1
_kind[list(BREAKS)] = 2
_powers = np.ones((2, 1), np.uint64)


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of BASE and of its inverse, modulo 2 ** 64."""
    global _powers
    if _powers.shape[1] < count:
        steps = np.array([[BASE], [pow(BASE, -1, 2 ** 64)]], np.uint64).repeat(count, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of each span of ``values`` that does not depend on where the span lies."""
    up, down = powers(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * down[starts]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(SCRAMBLE)


@dataclass
class Portion:
    """Texts with their languages, as arrays over all words."""

    texts: list[bytes]
    langs: list[str]

    def __post_init__(self):
        self.text = b"\n".join(self.texts).lower()
        self.raw = np.frombuffer(self.text, np.uint8)
        kind = _kind[self.raw]
        edges = np.diff((kind == 0).astype(np.int8), prepend=0, append=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(kind == 2)[self.starts] if len(self.raw) else self.starts
        number = {lang: i for i, lang in enumerate(dict.fromkeys(self.langs))}
        self.names = list(number)
        text_starts = np.cumsum([0, *(len(t) + 1 for t in self.texts[:-1])])
        self.lang = np.array([number[name] for name in self.langs])[
            np.searchsorted(text_starts, self.starts, side="right") - 1]

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.raw.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the ``size`` words from each word on: a fingerprint with the language, and if one piece holds them."""
        first = np.arange(max(len(self.starts) - size + 1, 0))
        salts = np.array([xxhash.xxh64_intdigest(name, size) for name in self.names], np.uint64)
        return (span_hashes(self.word_hashes, first, first + size) + salts[self.lang[first]],
                self.piece[first] == self.piece[first + size - 1])

    def word_numbers(self) -> np.ndarray:
        """A number for each word, equal for equal words only; hashes are checked against the text."""
        _, first, number = np.unique(self.word_hashes, return_index=True, return_inverse=True)
        sizes, same = self.ends - self.starts, first[number]
        alike = (sizes == sizes[same]).all()
        if alike:
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            alike = (self.raw[np.repeat(self.starts, sizes) + within] == self.raw[np.repeat(self.starts[same], sizes) + within]).all()
        if not alike:
            known: dict[bytes, int] = {}
            number = np.array([known.setdefault(self.text[a:b], len(known)) for a, b in zip(self.starts, self.ends)])
        return number


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """Texts put together to about PORTION bytes; longer ones are cut where no phrase goes across."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            at = 0
            while at < len(text):
                end = _break.search(text, at + PORTION)
                part = text[at:end.start() if end else len(text)]
                at += len(part) + 1
                texts.append(part)
                langs.append(lang)
                size += len(part)
                if size >= PORTION:
                    yield Portion(texts, langs)
                    texts, langs, size = [], [], 0
    if texts:
        yield Portion(texts, langs)


def passes(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the sieve holds each fingerprint; it may hold a few more than were put in, never fewer."""
    bit = fingerprints >> np.uint64(64 - SIEVE_BITS)
    return (sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _sieve(frequent: DataFrame) -> np.ndarray:
    """The counted parts ``fp`` of fingerprints as set bits; at most 4,096 rows of 4 kB reach the driver."""
    sieve = np.zeros(2 ** SIEVE_BITS // 8, np.uint8)
    place = F.shiftright("fp", COUNTED_BITS - SIEVE_BITS) + 1
    for row in (frequent.groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        at = (row.part - 1) * len(row.bits)
        sieve[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return sieve


def _count(size: int, sieve) -> Callable:
    """Fingerprints of ``size`` words whose two shorter parts pass the sieve, with their number."""
    schema = pa.schema([("fp", pa.int64()), ("seen", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            found, together = portion.fingerprints(size)
            if size > 1 and len(found):
                known = passes(sieve.value, portion.fingerprints(size - 1)[0])
                together &= known[:-1] & known[1:]
            values, seen = np.unique(found[together] >> np.uint64(64 - COUNTED_BITS), return_counts=True)
            yield batch_of(schema, values.view(np.int64), seen)

    return count


def _read(longest: int, sieve) -> Callable:
    """``(lang, size, phrase, seen)`` of phrases that pass the sieve; size 0 counts all words."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("seen", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            if not len(portion.starts):
                continue
            words, starts, ends = portion.word_numbers(), portion.starts.tolist(), portion.ends.tolist()
            totals = np.bincount(portion.lang, minlength=len(portion.names))
            yield batch_of(schema, portion.names, [0] * len(totals), [""] * len(totals), totals)
            number, known = portion.lang, np.ones(len(words), bool)
            for size in range(1, longest + 1):
                found, together = portion.fingerprints(size)
                known = known[:len(found)] & together & passes(sieve.value, found)
                at = np.flatnonzero(known)
                # The number of the words before and that of the last word name a phrase exactly.
                keys = number[at].astype(np.int64) * (words.max() + 1) + words[at + size - 1]
                _, first, group, seen = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                number = np.zeros(len(found), np.int64)
                number[at] = group
                phrases = [b" ".join([portion.text[starts[j]:ends[j]] for j in range(i, i + size)]).decode()
                           for i in at[first].tolist()]
                yield batch_of(schema, [portion.names[i] for i in portion.lang[at[first]]], [size] * len(phrases), phrases, seen)

    return read


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                  longest: int = 5) -> DataFrame:
    """``(lang, size, phrase, seen)``: all phrases of up to ``longest`` words that occur ``least`` times.

    The row of size 0 has the number of all words of the language.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(text_bytes(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    sieve = np.zeros(2 ** SIEVE_BITS // 8, np.uint8)
    for size in range(1, longest + 1):
        counted = texts.mapInArrow(_count(size, context.broadcast(sieve)), "fp long, seen long")
        sieve = sieve | _sieve(counted.groupBy("fp").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least))
    return (texts.mapInArrow(_read(longest, context.broadcast(sieve)), "lang string, size int, phrase string, seen long")
            .groupBy("lang", "size", "phrase").agg(F.sum("seen").alias("seen"))
            .filter((F.col("seen") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two where that
    explains it best: its score is ``floor(1000 * a * n / (l * r))`` for the cut with the lowest
    such value, with ``l`` and ``r`` the counts of the parts and ``n`` that of all words. Phrases
    that never occur outside one longer phrase are left out. Ties go to the more frequent phrase,
    then by the order of its bytes.

    A null text counts as empty, a null language as ``und``; repeated rows count each time. Texts
    too short or too few for a frequent phrase, and an empty table, give no rows. Other columns
    are not read.
    """
    counts = cut(phrase_counts(docs, text_col, lang_col, least, longest))
    totals = small_side(counts.filter("size = 0").select("lang", F.col("seen").alias("n")))
    found = counts.filter("size > 1").withColumnRenamed("seen", "a")
    parts = counts.filter("size > 0").select("lang", "phrase", "seen")

    def part(name: str, count: str) -> DataFrame:
        return parts.select("lang", F.col("phrase").alias(name), F.col("seen").alias(count))

    # A phrase inside a longer one of equal count is also inside one that has a single word more.
    inside = (found.filter("size > 2")
              .select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"),
                                                F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (found.join(inside, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") < F.col("a"))))
    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    score = F.expr("(cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
