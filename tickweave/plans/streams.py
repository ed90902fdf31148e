"""Streaming jobs run over a stored topic: each drains what is available,
stops, and returns the table its sink holds.

The topic folder is read with the file source; pass ``format="kafka"`` and
broker options to ``topic_scan`` to run the same jobs against a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.quotes import SUM_TYPE, decode_quotes
from ..functions.timeparts import floor_to
from ..operators.windows import mean_of
from ..session import run_folder
from ..sources.stored_tables import MessageTotals
from ..sources.topics import TABLE_SCHEMAS, folder_and_glob, read_table, table_path, topic_scan
from ..streaming import jobs as J
from ..streaming.carried import (ALERT_SCHEMA, BTC_SCHEMA, SNAPSHOT_SCHEMA, live_btc_prices, live_snapshot,
                                 live_spike_alerts)
from ..streaming.live_feed import drain, live_feed, topic_folder_sink, topic_folder_stream
from ..streaming.pipeline import await_all, quote_pipeline, table_sink
from ..streaming.sinks import read_batches, run_available, run_processing_time
from ..streaming.trade_table import current_trades, trade_table, trade_table_sink


# Stored messages read into one micro-batch at most.
BATCH = {"maxBytesPerTrigger": str(16 << 30)}


def _quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_scan(spark, table_path(data_dir, "quote_topic"), streaming=True, options=BATCH)


def _spot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_scan(spark, table_path(data_dir, "spot_topic"), streaming=True, options=BATCH)


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a landed table, file by file."""
    folder, glob = folder_and_glob(table_path(data_dir, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**BATCH)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(folder)


def quote_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the quote topic as a typed table of decoded messages with reject reasons."""
    root = run_folder(spark, "quote_decode_stream")
    writer = J.land_decoded_quotes(_quote_stream(spark, data_dir), f"{root}/decoded")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return J.read_decoded_quotes(spark, f"{root}/decoded")


def spot_topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the spot topic into the typed spot table, with a quarantine."""
    root = run_folder(spark, "spot_ingest_stream")
    writer = J.land_spots(_spot_stream(spark, data_dir), f"{root}/spots", f"{root}/quarantine")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return J.read_spots(spark, f"{root}/spots")


def quote_batch_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averager: pooled mean of each 5-second processing-time batch, published as JSON."""
    root = run_folder(spark, "batch_average_stream")
    writer = J.batch_average(_quote_stream(spark, data_dir), f"{root}/averages", f"{root}/average_topic")
    run_processing_time(writer.option("checkpointLocation", f"{root}/checkpoint"), "5 seconds")
    return J.read_batch_averages(spark, f"{root}/averages")


def quote_window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time averager: pooled mean per 5-second window, 10-minute watermark."""
    root = run_folder(spark, "window_average_stream")
    writer = J.window_average(_quote_stream(spark, data_dir), f"{root}/windows", f"{root}/average_topic")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return J.read_windows(spark, f"{root}/windows")


def quote_trade_persist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persister: stream valid quotes into the keyed trade table, rejects quarantined."""
    root = run_folder(spark, "trade_persist_stream")
    table = trade_table(spark, f"{root}/trades", read_table(spark, data_dir, "trade_history"))
    writer = J.persist_trades(_quote_stream(spark, data_dir), table, f"{root}/quarantine")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return current_trades(table)


def quote_feed_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed live: publish polled quotes, stream them into averages, trades and rejects.

    Returns the trade table once every published message has streamed through.
    """
    root = run_folder(spark, "live_feed")
    table = trade_table(spark, f"{root}/trades", read_table(spark, data_dir, "trade_history"))
    ticks = _table_stream(spark, data_dir, "quote_ticks")
    drain(live_feed(
        ticks, read_table(spark, data_dir, "watchlist"), topic_folder_sink(f"{root}/topic"),
        topic_folder_stream(spark, f"{root}/topic", BATCH), J.window_sink(f"{root}/windows", f"{root}/average_topic"),
        trade_table_sink(table), table_sink(f"{root}/quarantine"), f"{root}/checkpoints",
        publish_trigger={"availableNow": True}, trigger={"processingTime": "1 second"}))
    return current_trades(table)


def quote_topic_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote topic feeding the averager, the persister and a quarantine; returns the quarantine.

    The three sinks are independent queries with their own checkpoints, so a
    failing sink neither stops nor repeats the others.
    """
    root = run_folder(spark, "quote_fanout")
    started = quote_pipeline(
        _quote_stream(spark, data_dir), J.window_sink(f"{root}/windows", f"{root}/average_topic"),
        table_sink(f"{root}/trades"), table_sink(f"{root}/quarantine"), f"{root}/checkpoints",
        trigger={"availableNow": True})
    await_all(started)
    return J.read_quarantine(spark, f"{root}/quarantine")



def _append_to_table(result: DataFrame, root: str) -> DataFrame:
    """Run an append-mode stream into a parquet table and read it back."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint"))
    run_available(writer)
    return result.sparkSession.read.schema(result.schema).parquet(f"{root}/table")


def quote_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote stream without producer re-sends, written to a topic folder."""
    root = run_folder(spark, "quote_dedup_stream")
    return _append_to_table(J.deduplicated_messages(_quote_stream(spark, data_dir)), root)


def quote_latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live price board: latest valid price per symbol."""
    root = run_folder(spark, "price_board")
    writer = J.price_board(_quote_stream(spark, data_dir), f"{root}/board")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return J.read_price_board(spark, f"{root}/board")


def quote_symbol_window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol mean per one-minute message-time window, 10-minute watermark."""
    root = run_folder(spark, "symbol_window_average_stream")
    return _append_to_table(J.symbol_window_average(_quote_stream(spark, data_dir)), root)


def quote_ohlc_1m_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars per symbol from the quote stream, appended when final."""
    root = run_folder(spark, "ohlc_1m_stream")
    return _append_to_table(J.minute_bars(_quote_stream(spark, data_dir)), root)


def quote_session_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol activity sessions (no gap of 5 minutes or more) from the quote stream."""
    root = run_folder(spark, "session_activity_stream")
    return _append_to_table(J.activity_sessions(_quote_stream(spark, data_dir)), root)


def spot_average_1m_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean USD spot price per one-minute window from the spot stream, 2-minute watermark."""
    root = run_folder(spark, "spot_average_stream")
    return _append_to_table(J.spot_minute_average(_spot_stream(spark, data_dir)), root)


def price_spike_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the live quote stream: >5% move from the previous quote within a minute."""
    root = run_folder(spark, "spike_alert_stream")
    writer = live_spike_alerts(_quote_stream(spark, data_dir), f"{root}/alerts")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/alerts", ALERT_SCHEMA)


def quote_price_snapshot_1m_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's latest price at each minute, live, also while the symbol is quiet."""
    root = run_folder(spark, "snapshot_stream")
    writer = live_snapshot(_quote_stream(spark, data_dir), f"{root}/ticks")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/ticks", SNAPSHOT_SCHEMA)


def quote_price_in_btc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock quotes in bitcoin, live, from the quote stream and the spot stream."""
    root = run_folder(spark, "btc_stream")
    writer = live_btc_prices(_quote_stream(spark, data_dir), _spot_stream(spark, data_dir), f"{root}/prices")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/prices", BTC_SCHEMA)


# Portions that a stored topic is taken in by: each has every so many of its partitions.
PORTIONS = 3


def window_totals(spark: SparkSession, root: str) -> MessageTotals:
    """The stored counts and sums of five-second windows at ``root``."""
    return MessageTotals(spark, root, "window_start timestamp", {"n": ("long", F.sum), "price_sum": (SUM_TYPE, F.sum)},
                         groups=PORTIONS)


def take_in_portion(totals: MessageTotals, messages: DataFrame) -> None:
    """Add the valid quotes of newly landed messages to their windows.

    Late quotes reach their old windows and copies count once; a portion that is delivered
    again, whole or in part, adds nothing.
    """
    valid = decode_quotes(messages).where(F.col("reject_reason").isNull())
    totals.take_in(valid.select("topic", "partition", "offset", "timestamp", floor_to("timestamp", 5).alias("window_start"),
                                F.lit(1).alias("n"), F.col("price").alias("price_sum")))


def read_window_totals(totals: MessageTotals) -> DataFrame:
    """Count, sum and mean of each window."""
    return totals.read().select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"), "n",
        F.col("price_sum").cast(SUM_TYPE).alias("price_sum"), mean_of(F.col("price_sum"), F.col("n")).alias("average"))


def quote_window_stats_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stored five-second counts, sums and means current as parts of the topic land."""
    totals = window_totals(spark, f"{run_folder(spark, 'window_upkeep')}/windows")
    for portion in range(PORTIONS):
        take_in_portion(totals, read_table(spark, data_dir, "quote_topic").where(F.col("partition") % PORTIONS == portion))
    return read_window_totals(totals)
