"""Benchmark items inside documents, by containment search over MinHash sketches.

A test item is far shorter than the documents that may quote it, so the share of the item
found in the document counts, not their overall likeness. Items are divided by size. Each size
class has a sketch length, chosen so that a document that holds the wanted share of an item's
shingles must hold at least one of the item's smallest shingle hashes. Documents that hold one
are checked in full with the shingles themselves. Nothing is missed and long documents need
neither sketches nor windows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import cut, row_keys, small_side, without_rows

BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def shingles(of: Column, width: Column | int, each) -> Column:
    """``each(first word)`` for every run of ``width`` words of the array ``of``; none if it is shorter."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(of) - width + 1, F.lit(1))), each)


def shingle_hashes(of: Column, width: int) -> Column:
    """Hashes of every run of ``width`` words."""
    found = shingles(of, width, lambda i: F.xxhash64(*[F.get(of, i + (k - 1)) for k in range(width)]))
    return F.when(F.size(of) >= width, found).otherwise(F.array().cast("array<long>"))


def shingle_texts(of: Column, width: Column) -> Column:
    found = F.array_distinct(shingles(of, width, lambda i: F.concat_ws(" ", F.slice(of, i, width))))
    return F.when(F.size(of) >= width, found).otherwise(F.array().cast("array<string>"))


def sketched_items(items: DataFrame, item_col: str, text_col: str, width: int, share: float) -> DataFrame:
    """``(item_id, width, shingles, sketch)`` for items with words; equal items each keep a row."""
    wide = (items.select(F.col(item_col).alias("item_id"), words(F.col(text_col)).alias("words"))
            .withColumn("width", F.least(F.size("words"), F.lit(width))).filter("width > 0")
            .withColumn("shingles", shingle_texts(F.col("words"), F.col("width"))))
    hashes = F.lit(None).cast("array<long>")
    for w in range(1, width + 1):
        hashes = F.when(F.col("width") == w, shingle_hashes(F.col("words"), w)).otherwise(hashes)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1  # of the item's size class
    enough = (largest - F.ceil(largest * share) + 1).cast("int")
    return (wide.withColumn("sketch", F.slice(F.array_sort(F.array_distinct(hashes)), 1, enough))
            .select("item_id", "width", "shingles", "sketch"))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                    share: float = 0.8) -> DataFrame:
    """``(id, check, item_id, n_shingles, n_found, containment)`` of items contained in documents.

    An item counts as contained if at least ``share`` of its distinct ``width``-word shingles
    occur in the document. An item of fewer words is one shingle of its own length; one without
    words is never found. Case and punctuation are ignored. Null texts count as empty, repeated
    rows give one result, and either table may be empty. ``check`` tells rows with null or
    repeated ids apart. Other columns are not read.
    """
    items = cut(sketched_items(items, item_col, item_text_col, width, share))
    widths = [r.width for r in items.select("width").distinct().collect()]  # at most `width` numbers
    rows = row_keys(docs, id_col, text_col)
    split = words(F.col("text"))
    sketches = small_side(cut(items.select("item_id", F.explode("sketch").alias("hash"))))
    hashes = F.concat(*[shingle_hashes(F.col("words"), w) for w in widths or [width]])
    hits = (rows.select("id", "check", split.alias("words"))
            .select("id", "check", F.explode(hashes).alias("hash"))
            .join(sketches, "hash").groupBy("id", "check").agg(F.collect_set("item_id").alias("items")))
    texts = (rows.join(small_side(cut(hits)), ["id", "check"]).dropDuplicates(["id", "check"])
             .select("given_id", "check", F.explode("items").alias("item_id"), split.alias("words")))
    found = F.size(F.array_intersect("shingles", shingle_texts(F.col("words"), F.col("width"))))
    return (texts.join(small_side(items.select("item_id", "width", "shingles")), "item_id")
            .select(F.col("given_id").alias("id"), "check", "item_id", F.size("shingles").alias("n_shingles"),
                    found.alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")).filter(F.col("containment") >= share))


def without_contained(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **settings) -> DataFrame:
    """``docs`` without the rows that contain an item, all columns kept."""
    found = contained_items(docs, items, id_col, text_col, **settings)
    return without_rows(docs, cut(found.select(F.coalesce("id", F.lit(0)).alias("id"), "check").distinct()),
                        id_col, text_col)
