"""Balanced contiguous shards from a global running sum of text sizes.

Rows are range-sorted by id into partitions. Each partition's total size gives the sum
ahead of it, a running sum inside each partition gives every row's place in the whole,
and equal targets cut the line into shards. Shard sizes therefore differ by less than
the largest row; all steps are DataFrame functions.

A null text has no bytes. Null ids come first; repeated rows keep their own places; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root

#: Bytes every row takes besides its text.
ROW_BYTES = 16


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard from 0 to ``shards - 1`` and a slot in it.

    Returns id, size (UTF-8 bytes of the text plus ``ROW_BYTES``), text_crc32, shard and
    slot (from 0 without gaps, in id order).
    """
    spark = docs.sparkSession
    work_root(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are drawn from a sample, so the dealt rows are kept before they are summed.
    dealt = (rows.repartitionByRange(parts, "id", "arrival")
             .select("id", "arrival", "size", "text_crc32", F.spark_partition_id().alias("part"))
             .checkpoint())
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    everything = Window.partitionBy()
    totals = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
        F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead"),
        F.sum("bytes").over(everything).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("id", "arrival")
    placed = (dealt
              .withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(inside))
              .join(F.broadcast(totals), "part")
              .withColumn("middle", 2 * (F.col("bytes_ahead") + F.col("upto")) - F.col("size"))
              .select("id", "size", "text_crc32",
                      F.least(F.expr(f"int(middle * {int(shards)} div (2 * all_bytes))"),
                              F.lit(shards - 1)).alias("shard"),
                      (F.col("rows_ahead") + F.col("row") - 1).alias("place")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # a row per shard
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first")).alias("slot")))
