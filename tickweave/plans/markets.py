"""Jobs that join the quote feed with executed trades and the bitcoin price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.quotes import VALID_QUOTES_SQL
from ..functions.spot import USD_SPOTS_SQL, decode_spots
from ..functions.timeparts import floor_to, utc_day
from ..operators import markets as K
from ..operators import messages as M
from ..operators import windows as W
from ..session import run_folder
from ..sources.stored_tables import StoredTable
from ..sources.topics import read_table

MARKET_SCHEMA = ("part int, symbol string, day date, quotes long, open decimal(18,6), high decimal(18,6), "
                 "low decimal(18,6), close decimal(18,6), trades long, volume decimal(28,0), vwap double, "
                 "btc_close decimal(18,2)")
REJECT_SCHEMA = "part int, topic string, partition int, offset long, timestamp timestamp, value binary, reject_reason string"


def quote_vwap_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted mean trade price per symbol and minute."""
    return K.minute_vwap(read_table(spark, data_dir, "trade_prints"))


def symbol_bitcoin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each symbol's hourly price moves follow bitcoin's."""
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
    closes = valid.groupBy("symbol", floor_to("timestamp", 3600).alias("hour")).agg(
        F.max_by("price", W.message_order()).alias("close"))
    return K.bitcoin_beta(closes, W.spot_hourly_bars(M.usd_spots(read_table(spark, data_dir, "spot_topic"))))


def trade_quote_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every executed trade against the price quoted for its symbol at that moment."""
    return K.trades_against_quotes(read_table(spark, data_dir, "trade_prints"),
                                   M.valid_quotes(read_table(spark, data_dir, "quote_topic")))


def load_market_days(quotes: DataFrame, prints: DataFrame, spots: DataFrame, table: StoredTable,
                     quarantine: StoredTable, first_day=None, last_day=None) -> None:
    """Load days into the market table and the rejected messages of both topics into ``quarantine``.

    Each day loaded replaces what the table has for it; other days are not touched.
    ``first_day`` and ``last_day`` (dates, inclusive) limit what is read.
    """
    def wanted(rows: DataFrame, column: str) -> DataFrame:
        if first_day is not None:
            rows = rows.where(F.col(column) >= F.lit(str(first_day)).cast("timestamp"))
        if last_day is not None:
            rows = rows.where(F.col(column) < F.date_add(F.lit(str(last_day)).cast("date"), 1).cast("timestamp"))
        return rows

    quotes, prints, spots = wanted(quotes, "timestamp"), wanted(prints, "ts"), wanted(spots, "timestamp")
    bad_spots = (decode_spots(spots, keep=["topic", "partition", "offset", "timestamp", "value"])
                 .where(F.col("reject_reason").isNotNull()).drop("key_time", "currency", "amount").distinct())
    rejects = M.quote_rejects(quotes).unionByName(bad_spots)
    quarantine.replace(rejects.withColumn("part", F.unix_date(utc_day("timestamp"))))
    days = K.market_days(M.valid_quotes(quotes), prints, M.usd_spots(spots))
    table.replace(days.withColumn("part", F.unix_date("day")))


def market_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days of quotes, trades and bitcoin prices into one market table."""
    root = run_folder(spark, "market_days")
    table = StoredTable(spark, f"{root}/market", MARKET_SCHEMA)
    load_market_days(*(read_table(spark, data_dir, name) for name in ("quote_topic", "trade_prints", "spot_topic")),
                     table, StoredTable(spark, f"{root}/rejects", REJECT_SCHEMA))
    return table.read().drop("part")


# Reference SQL (DuckDB) over views named after the tables.
VWAP_1M_SQL = """
SELECT symbol, date_trunc('minute', ts) AS minute, count(*) AS trades, CAST(sum(volume) AS DECIMAL(28,0)) AS volume,
       CAST(sum(price * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) AS vwap
FROM (SELECT DISTINCT * FROM trade_prints) t WHERE price IS NOT NULL AND volume > 0 GROUP BY 1, 2
"""

BITCOIN_BETA_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_QUOTES_SQL}) WHERE symbol IS NOT NULL),
c AS (SELECT symbol, date_trunc('hour', "timestamp") AS hour,
             arg_max(price, (epoch_us("timestamp"), "partition", "offset"))::DOUBLE AS close FROM v GROUP BY 1, 2),
b AS (SELECT date_trunc('hour', "timestamp") AS hour,
             arg_max(amount, (epoch_us("timestamp"), "partition", "offset"))::DOUBLE AS close
      FROM ({USD_SPOTS_SQL}) GROUP BY 1),
r AS (SELECT c.symbol, c.hour, ln(c.close / p.close) AS y FROM c
      JOIN c p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR WHERE c.close > 0 AND p.close > 0),
x AS (SELECT b.hour, ln(b.close / p.close) AS x FROM b JOIN b p ON p.hour = b.hour - INTERVAL 1 HOUR
      WHERE b.close > 0 AND p.close > 0),
g AS (SELECT symbol, count(*) AS shared, covar_pop(y, x) AS cov, var_pop(x) AS var, corr(y, x) AS corr,
             min(x) < max(x) AS moves, min(y) < max(y) AS own FROM r JOIN x USING (hour) GROUP BY symbol)
SELECT s.symbol, coalesce(shared, 0) AS shared, CASE WHEN shared >= 30 AND moves THEN cov / var END AS beta,
       CASE WHEN shared >= 30 AND moves AND own THEN corr END AS corr
FROM (SELECT DISTINCT symbol FROM v) s LEFT JOIN g USING (symbol)
"""
