"""Analytical jobs over decoded quotes: returns, alerts, volatility, movers,
gaps, as-of conversions, moving averages, correlations, samples, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.quotes import VALID_QUOTES_SQL, decode_quotes
from ..functions.spot import USD_SPOTS_SQL
from ..functions.timeparts import floor_to, millis_between, utc_day
from ..operators import messages as M
from ..operators import sequences as SQ
from ..operators import sketches as SK
from ..operators import windows as W
from ..operators.changes import SPIKE_THRESHOLD, SPIKE_WINDOW_MS, price_changes, spikes
from ..operators.sampling import asof_lookup, fixed_cadence_snapshot
from ..session import landed
from ..sources.topics import read_table

EWMA_ALPHA = 0.1


def _valid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic"))
    return valid.where(F.col("symbol").isNotNull())


def returns(valid: DataFrame, bucket_seconds: int = SQ.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each valid quote that has a preceding one against it."""
    return price_changes(valid, bucket_seconds).where(F.col("gap_ms").isNotNull())


def quote_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change of each valid quote against the symbol's previous valid quote."""
    return returns(_valid_symbols(spark, data_dir))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes moving more than 5% from the symbol's previous quote within a minute."""
    return spikes(returns(_valid_symbols(spark, data_dir)))


def symbol_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of one-minute log returns per symbol and UTC day.

    A symbol-day holds at most 1,440 bars, so the window per (symbol, day)
    is bounded whatever the message volume.
    """
    bars = W.symbol_minute_bars(_valid_symbols(spark, data_dir)).withColumn("day", utc_day("minute"))
    w = Window.partitionBy("symbol", "day").orderBy("minute")
    logret = F.ln(F.try_divide(F.col("close").cast("double"), F.lag("close").over(w).cast("double")))
    rets = bars.select("symbol", "day", logret.alias("r"))
    return (rets.groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("bars"), F.count("r").alias("returns"),
                 F.stddev_samp("r").alias("_sd"))
            .select("symbol", "day", "bars", (F.col("bars") - 1).alias("returns"),
                    F.when(F.col("bars") - 1 >= 2, F.col("_sd")).alias("volatility")))


def top_movers_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per day, the symbols whose price moved most from open to close."""
    bars = W.symbol_daily_bars(_valid_symbols(spark, data_dir))
    moved = (bars.where((F.col("n") >= 2) & (F.col("open") != 0))
             .select("day", "symbol", "open", "close",
                     ((F.col("close") / F.col("open")).cast("double") - 1).alias("move")))
    w = Window.partitionBy("day").orderBy(F.abs("move").desc(), F.col("symbol").asc())
    return (moved.select("day", F.row_number().over(w).cast("int").alias("mover_rank"),
                         "symbol", "open", "close", "move")
            .where(F.col("mover_rank") <= top))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between consecutive valid quotes per symbol and UTC day."""
    rows = _valid_symbols(spark, data_dir).select(
        "symbol", "timestamp", "partition", "offset", utc_day("timestamp").alias("day"))
    prev = SQ.add_previous(rows, by=["symbol", "day"], carry=["timestamp"],
                           bucket=SQ.time_bucket("timestamp", SQ.DEFAULT_BUCKET_SECONDS))
    gap = millis_between("timestamp", "prev_timestamp")
    staged = prev.select("symbol", "day", "prev_timestamp", gap.alias("gap"))
    best = F.max_by("prev_timestamp", F.struct(F.col("gap"), -F.unix_micros("prev_timestamp")))
    return (staged.groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("gap").alias("max_gap_ms"),
                 best.alias("gap_start")))


def quote_price_in_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid quote in bitcoin, at the latest USD spot price known at its time."""
    quotes = _valid_symbols(spark, data_dir).select("topic", "partition", "offset", "symbol", "timestamp", "price")
    spots = M.usd_spots(read_table(spark, data_dir, "spot_topic")).select(
        "timestamp", "partition", "offset", F.col("amount").alias("spot_amount"))
    joined = asof_lookup(quotes, spots, ["spot_amount"])
    return joined.select("topic", "partition", "offset", "symbol", "timestamp", "price", "spot_amount",
                         F.try_divide(F.col("price"), F.col("spot_amount")).cast("double").alias("btc_price"))


def ewma_price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted moving average of each symbol's price, quote by quote."""
    rows = _valid_symbols(spark, data_dir).select("topic", "partition", "offset", "symbol", "timestamp", "price")
    return SQ.ewma(rows, EWMA_ALPHA)


def return_correlation_top20(spark: SparkSession, data_dir: str, top: int = 20,
                             min_shared: int = 30) -> DataFrame:
    """Pearson correlation of one-minute log returns among the most-quoted symbols.

    The top symbols come from per-symbol counts (one row per symbol); pairs
    are formed per minute among at most ``top`` symbols, so a minute emits at
    most top*(top-1)/2 pairs.
    """
    valid = _valid_symbols(spark, data_dir)
    counts = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("c"))
    chosen = [r[0] for r in counts.orderBy(F.col("c").desc(), F.col("symbol").asc()).limit(top).collect()]
    bars = W.symbol_minute_bars(valid.where(F.col("symbol").isin(chosen))).select("symbol", "minute", "close")
    prev = bars.select("symbol", (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute"),
                       F.col("close").alias("prev_close"))
    rets = (bars.join(prev, ["symbol", "minute"])
            .select("symbol", "minute", F.ln(F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double"))).alias("r"))
            .where(F.col("r").isNotNull()))         # none from or to a price of zero
    a = rets.select(F.col("symbol").alias("symbol_a"), "minute", F.col("r").alias("ra"))
    b = rets.select(F.col("symbol").alias("symbol_b"), "minute", F.col("r").alias("rb"))
    pairs = a.join(b, "minute").where(F.col("symbol_a") < F.col("symbol_b"))
    agg = pairs.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("shared"),
                                                    F.covar_pop("ra", "rb").alias("_cov"),
                                                    F.stddev_pop("ra").alias("_sa"), F.stddev_pop("rb").alias("_sb"))
    ok = (F.col("shared") >= min_shared) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    corr = F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb"))
    result = agg.select("symbol_a", "symbol_b", "shared", F.when(ok, corr).alias("corr"))
    # Pairs of chosen symbols that never share a return minute still get a row;
    # the pair list is built from the (at most ``top``) chosen names.
    ordered = sorted(chosen, key=lambda s: s.encode("utf-8"))
    all_pairs = spark.createDataFrame(
        [(x, y) for i, x in enumerate(ordered) for y in ordered[i + 1:]], "symbol_a string, symbol_b string")
    return (all_pairs.join(result, ["symbol_a", "symbol_b"], "left")
            .select("symbol_a", "symbol_b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared"), "corr"))


def approx_distinct_symbols_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols quoted per UTC hour, from theta sketches."""
    rows = _valid_symbols(spark, data_dir).select(floor_to("timestamp", 3600).alias("hour"), "symbol")
    return SK.approx_distinct(rows, ["hour"], "symbol").withColumnRenamed("approx_symbol", "approx_symbols")


def approx_price_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of price per symbol and UTC day."""
    rows = _valid_symbols(spark, data_dir).select("symbol", utc_day("timestamp").alias("day"), "price")
    return SK.approx_quantiles(rows, ["symbol", "day"], "price", [0.5, 0.95], ["p50", "p95"])


def approx_heavy_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, symbols carrying a large share of valid quotes, in one bounded pass."""
    rows = _valid_symbols(spark, data_dir).select(utc_day("timestamp").alias("day"), "symbol")
    return SK.heavy_hitters(rows, "day", "symbol").select("day", "symbol", "approx_count", "total")


def quote_price_snapshot_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known price of every symbol at each one-minute tick, carried forward.

    The series end with the last valid message, whether or not it names a symbol.
    """
    decoded = decode_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("reject_reason").isNull())
    # Read several times. Copies of a message may stay: they don't change the last price.
    prices = landed(decoded.select("symbol", "timestamp", "partition", "offset", "price"), "quoted_prices")
    last = prices.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return fixed_cadence_snapshot(prices.where(F.col("symbol").isNotNull()), by=["symbol"], every_seconds=60, until=last)


def closing_price_daily(spark: SparkSession, data_dir: str, close_hour_utc: int = 21) -> DataFrame:
    """Each symbol's last valid price at or before the 16:00 Eastern (21:00 UTC) close."""
    rows = _valid_symbols(spark, data_dir).withColumn("day", utc_day("timestamp"))
    close_at = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 + close_hour_utc * 3600)
    before = rows.where(F.col("timestamp") <= close_at)
    order = F.struct("timestamp", "partition", "offset")
    return (before.groupBy("symbol", "day")
            .agg(F.max_by("price", order).alias("close_price"), F.max("timestamp").alias("as_of")))


# Reference SQL (DuckDB) over views named after the tables.
_SYMBOL_QUOTES_SQL = f"SELECT * FROM ({VALID_QUOTES_SQL}) v WHERE symbol IS NOT NULL"

RETURNS_SQL = f"""
WITH o AS (
  SELECT *, lag(price) OVER w AS prev_price, lag("timestamp") OVER w AS prev_ts
  FROM ({_SYMBOL_QUOTES_SQL}) q
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp", "partition", "offset"))
SELECT topic, "partition", "offset", symbol, "timestamp", price, prev_price,
       CASE WHEN prev_price <> 0 THEN CAST(price / prev_price AS DOUBLE) - 1 END AS ret,
       (epoch_us("timestamp") - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM o WHERE prev_ts IS NOT NULL
"""

SPIKE_ALERTS_SQL = f"""
SELECT topic, "partition", "offset", symbol, "timestamp", price, prev_price, ret,
       CASE WHEN ret > 0 THEN 'up' ELSE 'down' END AS direction
FROM ({RETURNS_SQL}) r WHERE gap_ms <= 60000 AND abs(ret) > 0.05
"""

FEED_GAP_SQL = f"""
WITH o AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS day, "timestamp",
         lag("timestamp") OVER (PARTITION BY symbol, CAST("timestamp" AS DATE)
                                ORDER BY "timestamp", "partition", "offset") AS prev_ts
  FROM ({_SYMBOL_QUOTES_SQL}) q),
g AS (SELECT *, (epoch_us("timestamp") - epoch_us(prev_ts)) // 1000 AS gap FROM o)
SELECT symbol, day, count(*) AS messages, max(gap) AS max_gap_ms,
       arg_max(prev_ts, (gap, -epoch_us(prev_ts))) FILTER (WHERE gap IS NOT NULL) AS gap_start
FROM g GROUP BY 1, 2
"""

CLOSING_PRICE_SQL = f"""
SELECT symbol, CAST("timestamp" AS DATE) AS day,
       arg_max(price, (epoch_us("timestamp"), "partition", "offset")) AS close_price, max("timestamp") AS as_of
FROM ({_SYMBOL_QUOTES_SQL}) q
WHERE epoch_us("timestamp") % 86400000000 <= 21 * 3600000000
GROUP BY 1, 2
"""

_MINUTE_BARS_SQL = f"""
SELECT symbol, date_trunc('minute', "timestamp") AS minute,
       arg_max(price, (epoch_us("timestamp"), "partition", "offset")) AS close
FROM ({_SYMBOL_QUOTES_SQL}) q GROUP BY 1, 2
"""

DAILY_VOLATILITY_SQL = f"""
WITH b AS (SELECT *, CAST(minute AS DATE) AS day FROM ({_MINUTE_BARS_SQL}) m),
r AS (SELECT symbol, day,
             ln(CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY symbol, day ORDER BY minute) AS DOUBLE)) AS r
      FROM b)
SELECT symbol, day, count(*) AS bars, count(*) - 1 AS returns,
       CASE WHEN count(*) - 1 >= 2 THEN stddev_samp(r) END AS volatility
FROM r GROUP BY 1, 2
"""

TOP_MOVERS_SQL = f"""
WITH d AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS n,
         arg_min(price, (epoch_us("timestamp"), "partition", "offset")) AS open,
         arg_max(price, (epoch_us("timestamp"), "partition", "offset")) AS close
  FROM ({_SYMBOL_QUOTES_SQL}) q GROUP BY 1, 2),
m AS (SELECT day, symbol, open, close, CAST(close / open AS DOUBLE) - 1 AS move FROM d WHERE n >= 2 AND open <> 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(move) DESC, encode(symbol) ASC) AS INTEGER) AS mover_rank
      FROM m)
SELECT day, mover_rank, symbol, open, close, move FROM r WHERE mover_rank <= 10
"""

PRICE_IN_BTC_SQL = f"""
WITH q AS ({_SYMBOL_QUOTES_SQL}),
s AS (SELECT "timestamp" AS sts, amount FROM ({USD_SPOTS_SQL}) u)
SELECT q.topic, q."partition", q."offset", q.symbol, q."timestamp", q.price, s.amount AS spot_amount,
       CAST(q.price / s.amount AS DOUBLE) AS btc_price
FROM q ASOF LEFT JOIN s ON q."timestamp" >= s.sts
"""

PRICE_SNAPSHOT_1M_SQL = f"""
WITH q AS (SELECT symbol, price, "timestamp", epoch_us("timestamp") AS us, "partition", "offset"
           FROM ({_SYMBOL_QUOTES_SQL}) v),
lim AS (SELECT (max(epoch_us("timestamp")) + 59999999) // 60000000 * 60000000 AS until
        FROM ({VALID_QUOTES_SQL}) v),
firsts AS (SELECT symbol, (min(us) + 59999999) // 60000000 * 60000000 AS t0 FROM q GROUP BY symbol),
ticks AS (SELECT symbol, make_timestamp(t) AS tick FROM firsts, lim, range(t0, until + 1, 60000000) r(t))
SELECT t.symbol, t.tick, q.price, q."timestamp" AS as_of
FROM ticks t ASOF JOIN q ON q.symbol = t.symbol AND q."timestamp" <= t.tick
"""
