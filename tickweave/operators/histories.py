"""What a feed of repeated quotes says in fewer rows: price histories and clean topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import work_root
from .audits import fingerprint
from .sequences import DEFAULT_BUCKET_SECONDS, MESSAGE_ORDER, time_bucket
from .windows import mean_of, window_stats

# Whole messages of all topic partitions meet in a bucket, so it is narrower than for decoded rows.
REBUILD_BUCKET_SECONDS = 600


def price_history(valid: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per run of equal prices of a symbol, numbered from 1, with the time it held.

    Prices are compared with the quote before, in message order. Each bucket of a symbol's
    time is scanned on its own. What crosses buckets (the last price, how many quotes and
    runs came before, and when the next run begins) comes from a table with a row per
    symbol and bucket.
    """
    bucket = ["symbol", "_bucket"]
    inside = Window.partitionBy(*bucket).orderBy(*MESSAGE_ORDER)
    rows = (valid.where(F.col("symbol").isNotNull()).select("symbol", "price", *MESSAGE_ORDER)
            .withColumn("_bucket", time_bucket("timestamp", bucket_seconds))
            .withColumns({"_nth": F.row_number().over(inside), "_before": F.lag("price").over(inside)}))
    # Changes within the bucket; whether its first quote is one depends on earlier buckets.
    rows = rows.withColumn("_change", F.coalesce(F.col("price") != F.col("_before"), F.lit(False)))
    place = F.struct("_nth", "timestamp")
    ends = rows.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_change").alias("_changes"), F.min(place).alias("_first"),
        F.min(F.when(F.col("_change"), place)).alias("_first_change"),
        F.min_by("price", "_nth").alias("_open"), F.max_by("price", "_nth").alias("_close"))

    along = Window.partitionBy("symbol").orderBy("_bucket")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("symbol").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_new", F.coalesce(F.col("_open") != F.lag("_close").over(along), F.lit(True)))
    ends = ends.withColumn("_quotes_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    begins = F.when(F.col("_new"), F.col("_first")).otherwise(F.col("_first_change"))
    ends = ends.withColumn("_begins", F.when(begins.isNotNull(), F.struct(
        (F.col("_quotes_before") + begins["_nth"]).alias("nth"), begins["timestamp"].alias("timestamp"))))
    ends = ends.select(
        *bucket, "_new", "_quotes_before",
        F.coalesce(F.sum(F.col("_changes") + F.col("_new").cast("int")).over(earlier), F.lit(0)).alias("_runs_before"),
        F.last("_begins", ignorenulls=True).over(later).alias("_next"),
        F.sum("_n").over(Window.partitionBy("symbol")).alias("_total"))

    runs = rows.join(ends, bucket).where(F.col("_change") | (F.col("_new") & (F.col("_nth") == 1)))
    runs = runs.withColumns({
        "_nth": F.col("_quotes_before") + F.col("_nth"),
        "version": F.col("_runs_before") + F.row_number().over(inside)}).withColumn(
        "_following", F.coalesce(F.lead(F.struct(F.col("_nth").alias("nth"), "timestamp")).over(inside), "_next"))
    return runs.select(
        "symbol", F.col("version").cast("long").alias("version"), "price", F.col("timestamp").alias("valid_from"),
        F.col("_following.timestamp").alias("valid_to"),
        (F.coalesce("_following.nth", F.col("_total") + 1) - F.col("_nth")).cast("long").alias("quotes"))


def rebuilt_topic(messages: DataFrame, bucket_seconds: int = REBUILD_BUCKET_SECONDS) -> DataFrame:
    """The messages of a damaged dump in creation order, under unbroken offsets.

    Stored copies and producer re-sends are dropped; unreadable values stay. Adds
    ``new_offset``, from 0 in every topic partition. Copies and re-sends share their
    creation time, so whole messages are shuffled once, by buckets of it, and numbered
    there; a table with a row per bucket and topic partition carries the numbers on.
    The rows are checkpointed, in order of creation within each topic partition.
    """
    work_root(messages.sparkSession)
    content = [F.col("value").isNull(), F.length("value"), *fingerprint("value")]
    names = [f"_k{i}" for i in range(len(content))]
    rows = (messages.withColumn("_bucket", time_bucket("timestamp", bucket_seconds)).repartitionByRange("_bucket")
            .withColumns(dict(zip(names, content))))
    alike = Window.partitionBy("_bucket", "timestamp", *names).orderBy("partition", "offset", "topic")
    place, key = F.struct("partition", "offset"), F.struct("partition", "offset", "topic")
    rows = rows.withColumns({"_original": F.first(place).over(alike), "_before": F.lag(key).over(alike)})
    rows = rows.where((F.col("value").isNull() | (F.col("_original") == place)) & ~F.col("_before").eqNullSafe(key))

    bucket = ["topic", "partition", "_bucket"]
    inside = Window.partitionBy("_bucket", "topic", "partition").orderBy("timestamp", "offset")
    rows = rows.select(*messages.columns, "_bucket", F.row_number().over(inside).alias("_nth")).checkpoint()
    earlier = Window.partitionBy("topic", "partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).select(
        *bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(before), bucket).select(
        *messages.columns, (F.col("_before") + F.col("_nth") - 1).cast("long").alias("new_offset"))


def late_corrections(valid: DataFrame, late: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Windows that gained quotes after they were published, as published and as they are now.

    ``late`` lists the messages (topic, partition, offset) that came too late. A window's
    average on time is null if all its quotes were late.
    """
    marked = valid.join(late.select("topic", "partition", "offset", F.lit(True).alias("late")),
                        ["topic", "partition", "offset"], "left")
    # Both averages from one pass: totals of punctual and of late quotes per window.
    halves = window_stats(marked, duration, by=("late",))
    both = halves.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"), F.max("late").alias("late"),
        F.coalesce(F.sum(F.when(F.col("late").isNull(), F.col("n"))), F.lit(0)).alias("on_time_n"),
        F.sum(F.when(F.col("late").isNull(), F.col("price_sum"))).alias("on_time_sum"))
    on_time = F.when(F.col("on_time_n") > 0, mean_of(F.col("on_time_sum"), F.greatest("on_time_n", F.lit(1))))
    return both.where("late").select("window_start", "window_end", "on_time_n", on_time.alias("on_time_average"),
                                     "n", mean_of(F.col("price_sum"), F.col("n")).alias("average"))
