"""Jobs that keep and check the keyed trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.quotes import VALID_QUOTES_SQL
from ..functions.timeparts import local_day
from ..operators import messages as M
from ..operators import trades as TR
from ..session import run_folder, work_root
from ..sources.topics import read_table
from ..sources.versions import current_table, replace_table


def persist_batch(quotes: DataFrame, table: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Merge every valid quote into the trade table at ``target`` and report per key.

    ``table`` is where the trade table starts from when ``target`` holds none yet.
    Rejected messages go to ``quarantine`` with raw value and reason. Running it again on
    the same target reports ``same`` for every key and leaves the rows as they are.
    """
    spark = quotes.sparkSession
    work_root(spark)
    replace_table(M.quote_rejects(quotes), quarantine)
    stored = current_table(spark, target)
    winners = TR.winning_trades(TR.trade_rows(M.valid_quotes(quotes)))
    # Landed once: the new table and the report both come from it.
    merge = TR.compare_with_table(table if stored is None else stored, winners).checkpoint()
    replace_table(TR.merged_table(merge), target)
    return TR.merge_actions(merge)


def quote_trade_persist_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persister as a batch replay: merge the quote topic into the trade table and report per key."""
    root = run_folder(spark, "trade_persist")
    return persist_batch(read_table(spark, data_dir, "quote_topic"), read_table(spark, data_dir, "trade_history"),
                         f"{root}/trade_table", f"{root}/quarantine")


def trade_upsert_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed trade table whose key adds the trading date (UTC-05:00)."""
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic"))
    trades = TR.trade_rows(valid).withColumn("trade_date", local_day("timestamp"))
    dated = TR.winning_trades(trades, keys=["stock_symbol", "trade_date", "trade_time"])
    out = run_folder(spark, "trade_table_dated")
    dated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trade_history_none_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the trade table: the text 'None' left by earlier writes becomes null."""
    repaired = TR.none_cleanup(read_table(spark, data_dir, "trade_history"))
    return replace_table(repaired, run_folder(spark, "trade_table_repaired"))


def trade_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys missing on either side, or priced differently, between table and topic."""
    winners = TR.winning_trades(TR.trade_rows(M.valid_quotes(read_table(spark, data_dir, "quote_topic"))))
    return TR.reconcile(read_table(spark, data_dir, "trade_history"), winners)


# Reference SQL (DuckDB) over views named after the tables.
_WINNERS_SQL = f"""
SELECT symbol AS stock_symbol, trade_time,
       arg_max(price, (epoch_us("timestamp"), "partition", "offset")) AS trade_price,
       max("timestamp") AS last_ts
FROM ({VALID_QUOTES_SQL}) v GROUP BY symbol, trade_time
"""

_COMPARE_SQL = f"""
SELECT coalesce(t.stock_symbol, w.stock_symbol) AS stock_symbol, coalesce(t.trade_time, w.trade_time) AS trade_time,
       t.trade_price AS stored_price, w.trade_price AS topic_price,
       t.stock_symbol IS NOT NULL AS in_table, w.tag IS NOT NULL AS in_topic
FROM trade_history t
FULL OUTER JOIN (SELECT *, 1 AS tag FROM ({_WINNERS_SQL})) w
  ON t.stock_symbol IS NOT DISTINCT FROM w.stock_symbol AND t.trade_time IS NOT DISTINCT FROM w.trade_time
"""

PERSIST_REPORT_SQL = f"""
SELECT stock_symbol, trade_time,
       CASE WHEN NOT in_table THEN 'insert' WHEN stored_price = topic_price THEN 'same' ELSE 'update' END AS action,
       stored_price AS old_price, topic_price AS new_price
FROM ({_COMPARE_SQL}) c WHERE in_topic
"""

PERSISTED_TABLE_SQL = f"""
SELECT stock_symbol, trade_time, CASE WHEN in_topic THEN topic_price ELSE stored_price END AS trade_price
FROM ({_COMPARE_SQL}) c
"""

RECONCILE_SQL = f"""
SELECT * FROM (
  SELECT stock_symbol, trade_time,
         CASE WHEN NOT in_topic THEN 'only_table' WHEN NOT in_table THEN 'only_topic'
              WHEN stored_price IS DISTINCT FROM topic_price THEN 'differs' END AS status,
         stored_price, topic_price
  FROM ({_COMPARE_SQL}) c) r
WHERE status IS NOT NULL
"""

UPSERT_DATED_SQL = f"""
SELECT symbol AS stock_symbol, CAST(make_timestamp(epoch_us("timestamp") - 18000000000) AS DATE) AS trade_date,
       trade_time, arg_max(price, (epoch_us("timestamp"), "partition", "offset")) AS trade_price,
       max("timestamp") AS last_ts
FROM ({VALID_QUOTES_SQL}) v GROUP BY 1, 2, 3
"""

NONE_CLEANUP_SQL = """
SELECT CASE WHEN stock_symbol = 'None' THEN NULL ELSE stock_symbol END AS stock_symbol,
       CASE WHEN trade_time = 'None' THEN NULL ELSE trade_time END AS trade_time,
       trade_price, coalesce(stock_symbol = 'None', false) OR coalesce(trade_time = 'None', false) AS changed
FROM trade_history
"""
