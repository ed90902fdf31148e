"""Windowed aggregates over decoded quotes and spot prices.

Counts, exact decimal sums and means per tumbling or sliding window, per
symbol-hour, per day, and open/high/low/close bars. Every aggregate here is
algebraic (count, sum, min, max, first/last by order), so Spark combines it
map-side before the shuffle and a hot symbol or busy window only adds rows to
the partial aggregates, never to one task's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.quotes import SUM_TYPE
from ..functions.timeparts import floor_to, utc_day
from .sequences import time_bucket

# Window lengths that a sliding average handles together.
SPAN_WINDOWS = 60

# Message order within a topic: create time, then partition, then offset.
def message_order() -> Column:
    """Sort key of a message: (timestamp, partition, offset)."""
    return F.struct("timestamp", "partition", "offset")


def mean_of(sum_col: Column, n_col: Column) -> Column:
    """Exact decimal sum divided by a count, as a double.

    The sum is held at DECIMAL(28,6) so the quotient keeps 16 decimals before
    the conversion to double.
    """
    return (sum_col.cast(SUM_TYPE) / n_col).cast("double")


def window_stats(valid: DataFrame, duration: str = "5 seconds", by: tuple = (),
                 price: str = "price", time_col: str = "timestamp",
                 slide: str | None = None) -> DataFrame:
    """Count, exact sum and mean of ``price`` per epoch-aligned window.

    Windows with no rows have no group. ``by`` adds grouping columns (the
    default pools every symbol). Works for tables and for watermarked
    streams, since it groups on ``window()`` of the event time.
    """
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    agg = (valid.groupBy(win.alias("w"), *by)
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(price).cast(SUM_TYPE)).alias("price_sum")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *by, "n", F.col("price_sum").cast(SUM_TYPE).alias("price_sum"),
                      mean_of(F.col("price_sum"), F.col("n")).alias("average"))


def symbol_hourly_stats(valid: DataFrame) -> DataFrame:
    """Per (symbol, UTC hour): count, exact sum and mean of valid prices.

    A null symbol forms its own group; symbols compare exactly.
    """
    return (valid.groupBy("symbol", floor_to("timestamp", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").cast(SUM_TYPE).alias("price_sum"))
            .select("symbol", "hour", "n", "price_sum", mean_of(F.col("price_sum"), F.col("n")).alias("average")))


def daily_rollup(valid: DataFrame) -> DataFrame:
    """Valid-quote counts and means at three levels: (day, symbol), day, all.

    One ``rollup`` over (day, symbol) shares the partial aggregates of all
    three levels; ``grouping_id`` separates a null symbol group from the day
    total.
    """
    agg = (valid.select(utc_day("timestamp").alias("day"), "symbol", "price")
           .rollup("day", "symbol")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("symbol"))
             .when(F.col("gid") == 1, F.lit("day")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "day", "symbol", "n",
                      mean_of(F.col("price_sum"), F.col("n")).alias("average"))


def sliding_symbol_average(valid: DataFrame, length: int = 60, slide: int = 5) -> DataFrame:
    """Per symbol moving mean over windows of ``length`` seconds starting every ``slide`` seconds.

    ``length`` is a multiple of ``slide``. Quotes are added up per slide first. A slide enters
    the windows at one start and leaves them at a later one; between two such changes all
    windows have the same quotes, so a running total gives their figures without copying
    each slide into every window. Time is cut into spans, so a busy symbol spreads over tasks.
    """
    per_window = length // slide
    span = SPAN_WINDOWS * per_window
    slides = (valid.where(F.col("symbol").isNotNull()).groupBy("symbol", time_bucket("timestamp", slide).alias("at"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum")))
    # Numbers of the first window that holds a slide and of the first one after it.
    first, after = F.col("at") - (per_window - 1), F.col("at") + 1
    parts = slides.select("symbol", "n", "price_sum", first.alias("first"), after.alias("after"), F.explode(
        F.sequence(F.floor(first / span), F.floor(F.col("at") / span))).alias("span"))
    changes = parts.select("symbol", "span", F.explode(F.array(
        F.struct(F.greatest("first", F.col("span") * span).alias("at"), "n", "price_sum"),
        F.struct(F.least("after", (F.col("span") + 1) * span).alias("at"), (-F.col("n")).alias("n"),
                 (-F.col("price_sum")).alias("price_sum")))).alias("x")).select("symbol", "span", "x.*")
    order = Window.partitionBy("symbol", "span").orderBy("at")
    so_far = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    alike = changes.select("symbol", "at", F.lead("at").over(order).alias("until"), F.sum("n").over(so_far).alias("n"),
                           F.sum("price_sum").over(so_far).alias("price_sum")).where("until > at and n > 0")
    windows = alike.select("symbol", "n", mean_of(F.col("price_sum"), F.col("n")).alias("average"),
                           F.explode(F.sequence("at", F.col("until") - 1)).alias("at"))
    return windows.select("symbol", F.timestamp_seconds(F.col("at") * slide).alias("window_start"),
                          F.timestamp_seconds(F.col("at") * slide + length).alias("window_end"), "n", "average")


def ohlc(rows: DataFrame, bucket: Column, bucket_name: str, by: tuple = ("symbol",),
         price: str = "price", with_times: bool = False) -> DataFrame:
    """Open, high, low, close and count per (by..., bucket) in message order."""
    order = message_order()
    aggs = [F.min_by(price, order).alias("open"), F.max(price).alias("high"),
            F.min(price).alias("low"), F.max_by(price, order).alias("close"),
            F.count(F.lit(1)).alias("n")]
    if with_times:
        aggs += [F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")]
    return rows.groupBy(*by, bucket.alias(bucket_name)).agg(*aggs)


def symbol_minute_bars(valid: DataFrame) -> DataFrame:
    """One-minute OHLC bars per non-null symbol (UTC minutes)."""
    rows = valid.where(F.col("symbol").isNotNull())
    return ohlc(rows, floor_to("timestamp", 60), "minute").select(
        "symbol", "minute", "open", "high", "low", "close", "n")


def symbol_daily_bars(valid: DataFrame) -> DataFrame:
    """Daily OHLC per non-null symbol (UTC days), with first and last times."""
    rows = valid.where(F.col("symbol").isNotNull())
    return ohlc(rows, utc_day("timestamp"), "day", with_times=True).select(
        "symbol", "day", "open", "high", "low", "close", "n", "first_ts", "last_ts")


def spot_window_stats(spots: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per window: count, mean, least and greatest spot amount."""
    return (spots.groupBy(F.window("timestamp", duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
            .select(F.col("w.start").alias("window_start"), "n",
                    mean_of(F.col("amount_sum"), F.col("n")).alias("average"),
                    "min_amount", "max_amount"))


def spot_hourly_bars(spots: DataFrame) -> DataFrame:
    """Hourly OHLC of spot amounts in message order."""
    return ohlc(spots, floor_to("timestamp", 3600), "hour", by=(), price="amount").select(
        "hour", "open", "high", "low", "close", "n")


def implied_fx(spots: DataFrame, base: str = "USD", unit_seconds: int = 3600) -> DataFrame:
    """Exchange rates implied by spot prices quoted in ``base`` and other currencies.

    Per (hour, currency) mean amount; each non-base currency is paired with
    the base mean of the same hour by a window over the hour's few currencies,
    so the messages are read once.
    """
    means = (spots.groupBy(floor_to("timestamp", unit_seconds).alias("hour"), "currency")
             .agg((F.sum("amount") / F.count(F.lit(1))).cast("double").alias("avg")))
    hour = Window.partitionBy("hour")
    paired = means.withColumn("usd_avg", F.max(F.when(F.col("currency") == base, F.col("avg"))).over(hour))
    return (paired.where((F.col("currency") != base) & F.col("usd_avg").isNotNull())
            .select("hour", "currency", "usd_avg", F.col("avg").alias("cur_avg"),
                    F.try_divide("usd_avg", "avg").alias("usd_per_unit")))
