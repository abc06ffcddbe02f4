"""Texts as SentencePiece token ids and back, for byte-pair vocabularies with byte fallback.

Each distinct word is encoded once. The words not seen before are merged together, as one flat
array of symbols. A stretch of symbols that no vocabulary piece can cross is a word of its own
here, so long strings without spaces fall apart into short ones while they are merged. In each
round every stretch merges the pair of lowest rank, at all its places from the left, and leaves
the array once none of its pairs can merge.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopcast.llm.common import text_bytes

SPACE = "▁"       # stands for a space in vocabulary pieces
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 500
MANY_CODES = 0x110000  # Unicode code points

codecs.register_error("mark_each_byte", lambda e: ("�", e.start + 1))


class PieceVocabulary:
    """Encoder and decoder for the model file at ``path``.

    The model must be a byte-pair one with byte fallback that puts a space before the text and
    changes no other character. Instances hold tables whose size depends on the vocabulary alone.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte pieces")
        self.byte_ids = np.array(byte_ids, np.int32)
        self.surfaces = [model.id_to_piece(i).encode() for i in ids]
        for value, i in enumerate(byte_ids):
            self.surfaces[i] = bytes([value])
        for i in ids:
            if model.is_control(i) or model.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode() if model.is_unknown(i) else b""
        pieces = {model.id_to_piece(i): i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.of_char = np.full(MANY_CODES, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]
        self._index_pairs(pieces, model)
        joined = {c for piece in pieces if len(piece) > 1 for c in piece}
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined and chr(c) != " ")
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile((r"(?s).+" if inner_space else rf" *[^ {alone}]+| +|[{alone}]").encode())
        self.known: dict[bytes, bytes] = {}

    def _index_pairs(self, pieces: dict[str, int], model: SentencePieceProcessor) -> None:
        """Sorted keys of all pairs of pieces that touch inside some piece, with what they merge to."""
        pairs = {}
        for piece in pieces:
            for i in range(len(piece) - 1):
                for j in range(i + 1, len(piece)):
                    left = pieces.get(piece[i:j])
                    if left is None:
                        continue
                    for k in range(j + 1, len(piece) + 1):
                        right = pieces.get(piece[j:k])
                        if right is not None:
                            pairs[left * len(self.surfaces) + right] = pieces.get(piece[i:k], -1)
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[k] for k in self.keys[:-1].tolist()), -1], np.int32)
        scores = np.array([model.get_score(i) for i in range(len(self.surfaces))], np.float32)
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.touching = len(scores)      # rank of pairs that only touch; those that never do rank one higher
        self.rank = np.where(self.merged < 0, self.touching, order[self.merged]).astype(np.int32)
        self.rank[-1] = self.touching + 1

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the tables; the last row if the two never touch in a piece."""
        key = left.astype(np.int64) * len(self.surfaces) + right
        at = np.searchsorted(self.keys, key)
        at[self.keys[at] != key] = len(self.keys) - 1
        return at

    def _symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One symbol per character, or per byte of characters outside the vocabulary, and its word."""
        joined = b"".join(words)
        raw = np.frombuffer(joined, np.uint8)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        first = (raw & 0xC0) != 0x80
        of_char = self.of_char[np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")]
        symbols = of_char[np.cumsum(first) - 1]
        stays = first | (symbols < 0)
        return np.where(symbols < 0, self.byte_ids[raw], symbols)[stays], word[stays]

    def _places(self, pair: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where to merge now, and which symbols are in stretches that are finished."""
        rank = self.rank[pair]
        starts = np.flatnonzero(np.concatenate([[True], rank[:-1] > self.touching]))
        sizes = np.diff(starts, append=len(rank))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        done = lowest >= self.touching
        at = np.flatnonzero((rank == lowest) & ~done)
        # Of places in a row, which share symbols, every second one merges.
        new_run = np.concatenate([[True], at[1:] != at[:-1] + 1])[:len(at)]
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        at = at[since % 2 == 0]
        stretch = np.repeat(np.arange(len(starts)), sizes)[at]
        several = np.bincount(stretch, minlength=len(starts))[stretch] > 1
        if several.any():
            many, stretch_of = at[several], stretch[several]
            made = self.merged[pair[many]]
            left = symbols[np.maximum(many - 1, 0)]
            beside = np.flatnonzero(many[1:] == many[:-1] + 2) + 1
            left[beside] = made[beside - 1]
            right = symbols[np.minimum(many + 2, len(symbols) - 1)]
            # A merge that opens a pair which ranks no higher goes on with that pair first.
            opens = (((self.rank[self._pair(left, made)] <= rank[many]) & (rank[many - 1] <= self.touching) & (many > 0))
                     | ((self.rank[self._pair(made, right)] <= rank[many]) & (rank[many + 1] <= self.touching)))
            before = np.cumsum(opens) - opens
            begins = np.concatenate([[True], stretch_of[1:] != stretch_of[:-1]])
            waits = before > np.maximum.accumulate(np.where(begins, before, 0))
            at = np.sort(np.concatenate([at[~several], many[~waits]]))
        return at, done

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers."""
        symbols, word = self._symbols(words)
        result, place = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        pair = np.full(len(symbols), len(self.keys) - 1)
        same = np.flatnonzero(word[1:] == word[:-1])
        pair[same] = self._pair(symbols[same], symbols[same + 1])
        while len(symbols):
            at, done = self._places(pair, symbols)
            result[place[done]] = symbols[done]
            symbols[at] = self.merged[pair[at]]
            pair[at] = pair[at + 1]
            stays = ~done
            stays[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            symbols, place, pair, changed = symbols[stays], place[stays], pair[stays], changed[stays]
            again = np.flatnonzero(changed & (self.rank[pair] <= self.touching))
            pair[again] = self._pair(symbols[again], symbols[again + 1])
        kept = result >= 0
        ends = 4 * np.cumsum(np.bincount(word[kept], minlength=len(words)))
        raw = result[kept].tobytes()
        return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as 32-bit numbers; an empty text has none."""
        found = [self.words.findall(b" " + t.replace(SPACE.encode(), b" ")) if t else [] for t in texts]
        new = set().union(*found)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
        new = list(new.difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new)))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in found]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front.

        A byte that is no part of a valid character becomes U+FFFD; an unknown id becomes U+2047
        between spaces.
        """
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        surfaces = pa.array(self.surfaces, pa.binary()).take(ids.values.slice(first, last - first))
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), surfaces), b"")
        space = SPACE.encode()
        return [t.removeprefix(space).replace(space, b" ").decode(errors="mark_each_byte") for t in joined.to_pylist()]


def encoded(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` of every row: the token ids of its whole text, without begin and end ids.

    A null or empty text has no ids; repeated rows and null document ids stay as they are; an
    empty table gives no rows. Other columns are not read.
    """
    tables = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary, not the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = tables.value.encode(batch.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
            .mapInArrow(encode, "id long, ids array<int>"))


def decoded(tokens: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``(id, ids, text)``: the text of each row of ``tokens(id, ids)``; null ids count as none."""
    tables = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = pa.array(tables.value.decode(batch.column(1)), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["id", "ids", "text"])

    return (tokens.select(F.col("id").cast("long"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(decode, "id long, ids array<int>, text string"))
