"""Executed trades beside the quotes and the bitcoin price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import canonical_symbol
from ..functions.timeparts import floor_to, utc_day
from ..session import landed
from .sampling import asof_lookup
from .sequences import DEFAULT_BUCKET_SECONDS
from .windows import message_order

VOLUME_TYPE = "decimal(28,0)"


def counted_trades(prints: DataFrame) -> DataFrame:
    """Distinct trades that have a price and a volume above zero."""
    return prints.distinct().where((F.col("volume") > 0) & F.col("price").isNotNull())


def traded_totals() -> list[Column]:
    """Aggregates of trades: how many, their volume, and price times volume."""
    volume = F.col("volume").cast("decimal(18,0)")
    return [F.count(F.lit(1)).alias("trades"), F.sum(volume).cast(VOLUME_TYPE).alias("volume"),
            F.sum(F.col("price") * volume).alias("value")]


def mean_price() -> Column:
    """Volume-weighted mean price from the totals."""
    return F.try_divide(F.col("value").cast("double"), F.col("volume").cast("double"))


def minute_vwap(prints: DataFrame) -> DataFrame:
    """Volume-weighted mean price per symbol and UTC minute."""
    return (counted_trades(prints).groupBy("symbol", floor_to("ts", 60).alias("minute")).agg(*traded_totals())
            .select("symbol", "minute", "trades", "volume", mean_price().alias("vwap")))


def hourly_returns(closes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Log return of each hour whose close, and that of the hour before, are above zero."""
    closes = closes.where(F.col("close") > 0).select(*by, "hour", F.col("close").cast("double").alias("close"))
    before = closes.select(*by, (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("before"))
    return closes.join(before, [*by, "hour"]).select(*by, "hour", F.ln(F.col("close") / F.col("before")).alias("ret"))


def bitcoin_beta(closes: DataFrame, bitcoin: DataFrame, min_hours: int = 30) -> DataFrame:
    """Slope and correlation of each symbol's hourly returns on bitcoin's.

    ``closes`` has a row per symbol and hour and ``bitcoin`` one per hour. Every symbol gets
    a row; the figures are null with fewer than ``min_hours`` shared hours or without any
    movement. Sums per symbol are combined from all tasks, so a busy symbol is no burden.
    """
    pairs = hourly_returns(closes, ("symbol",)).join(hourly_returns(bitcoin).withColumnRenamed("ret", "btc"), "hour")
    figures = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("shared"), F.covar_pop("ret", "btc").alias("cov"), F.var_pop("btc").alias("var"),
        F.var_pop("ret").alias("own_var"), (F.min("ret") < F.max("ret")).alias("moves"),
        (F.min("btc") < F.max("btc")).alias("btc_moves"))
    known = (F.col("shared") >= min_hours) & F.col("btc_moves")
    return closes.select("symbol").distinct().join(figures, "symbol", "left").select(
        "symbol", F.coalesce("shared", F.lit(0)).alias("shared"),
        F.when(known, F.try_divide("cov", "var")).alias("beta"), F.when(known & F.col("moves"), F.try_divide(
            "cov", F.sqrt("var") * F.sqrt("own_var"))).alias("corr"))


def last_of_each_instant(valid: DataFrame) -> DataFrame:
    """The last quote of every symbol and instant, the only one that a lookup by time can find.

    The only aggregate is a maximum, which stored copies don't change, so Spark leaves out a
    ``distinct()`` before it, and its shuffle of whole messages.
    """
    return (valid.where(F.col("symbol").isNotNull()).groupBy("symbol", "timestamp")
            .agg(F.max(F.struct("partition", "offset", "price")).alias("last")).select("symbol", "timestamp", "last.*"))


def trades_against_quotes(prints: DataFrame, valid: DataFrame) -> DataFrame:
    """Every trade with the latest quote of its symbol at that moment, however it is written.

    The lookup reads both sides twice, so they are landed once decoded and named.
    """
    name = canonical_symbol(F.col("symbol"))
    trades = prints.distinct().select("seq", "symbol", F.col("ts").alias("timestamp"), "price", name.alias("name"))
    quotes = last_of_each_instant(valid).select(
        name.alias("name"), "timestamp", "partition", "offset", F.col("price").alias("quote_price"),
        F.col("timestamp").alias("quote_ts"))
    found = asof_lookup(landed(trades, "named_trades"), landed(quotes, "named_quotes"), ["quote_price", "quote_ts"],
                        by=("name",), bucket_seconds=DEFAULT_BUCKET_SECONDS)
    ratio = F.try_divide(F.col("price").cast("double"), F.col("quote_price").cast("double"))
    return found.select("seq", "symbol", F.col("timestamp").alias("ts"), "price", "quote_price", "quote_ts",
                        (ratio - 1).alias("deviation"))


def market_days(valid: DataFrame, prints: DataFrame, spots: DataFrame) -> DataFrame:
    """Quotes, trades and the last bitcoin price per canonical symbol and UTC day.

    Spellings of a symbol are added up on their own first and then joined, so the names of
    all symbols are folded once a day and not for every quote.
    """
    order = message_order()
    per_spelling = valid.where(F.col("symbol").isNotNull()).groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min(F.struct(order.alias("at"), "price")).alias("first"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.max(F.struct(order.alias("at"), "price")).alias("last"))
    name = canonical_symbol(F.col("symbol")).alias("symbol")
    quotes = per_spelling.withColumn("symbol", name).groupBy("symbol", "day").agg(
        F.sum("quotes").alias("quotes"), F.min("first")["price"].alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max("last")["price"].alias("close"))
    trades = (counted_trades(prints).groupBy("symbol", utc_day("ts").alias("day")).agg(*traded_totals())
              .withColumn("symbol", name).groupBy("symbol", "day")
              .agg(*[F.sum(c).alias(c) for c in ("trades", "volume", "value")]))
    bitcoin = spots.groupBy(utc_day("timestamp").alias("day")).agg(F.max_by("amount", order).alias("btc_close"))
    return (quotes.join(trades, ["symbol", "day"], "full_outer").join(bitcoin, "day", "left").select(
        "symbol", "day", F.coalesce("quotes", F.lit(0)).alias("quotes"), "open", "high", "low", "close",
        F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("volume", F.lit(0)).cast(VOLUME_TYPE).alias("volume"),
        mean_price().alias("vwap"), "btc_close"))
