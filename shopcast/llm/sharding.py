"""Contiguous shards of nearly equal bytes, from running totals over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.common import cut, small_side, text_bytes

ROW_BYTES = 8  # what a row takes beside its text


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``: rows in id order, cut where equal shares of the bytes end.

    Rows are sorted over all machines by id. Each partition's bytes and rows are added up, the
    totals of the partitions before it give every row its place, and the shard is the equal
    share of all bytes that the middle of the row falls into. ``slot`` counts from 0 in each
    shard. A null text has no bytes; null ids come first; repeated rows follow each other; an
    empty table gives no rows. Other columns are not read.
    """
    text = text_bytes(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    order = ["id", "text_crc32", "size"]
    rows = cut(rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select("part", F.coalesce(F.sum("part_bytes").over(ahead), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("part_rows").over(ahead), F.lit(0)).alias("rows_before"),
                           F.sum("part_bytes").over(everything).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("place")
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = cut(rows.join(small_side(cut(totals)), "part")
                 .select("id", "size", "text_crc32", (F.col("rows_before") + F.row_number().over(within)).alias("row"),
                         F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")  # one row for each shard
            .select("id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
