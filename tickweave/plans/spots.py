"""Jobs over the bitcoin spot-price topic and the polled spot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.spot import DECODED_SPOTS_SQL, USD_SPOTS_SQL, decode_spots, spot_key, spot_value
from ..functions.timeparts import EASTERN_OFFSET_SECONDS, clock_text, local_second_of_day
from ..operators import messages as M
from ..operators import windows as W
from ..operators.audits import repeated_messages
from ..operators.sampling import fixed_cadence_snapshot
from ..session import run_folder
from ..sources.topics import read_table, topic_write

SPOT_TOPIC = "btc-spot"


def _spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spot_topic")


def spot_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the spot topic into a typed table of currency amounts with a quarantine.

    The typed table holds every distinct message (rejects included, with
    null currency and amount); the quarantine keeps the raw value of each
    rejected message beside its reason.
    """
    root = run_folder(spark, "spot_ingest")
    messages = _spots(spark, data_dir)
    decoded = M.decoded_spots(messages)
    decoded.write.mode("overwrite").parquet(f"{root}/spot_table")
    typed = spark.read.parquet(f"{root}/spot_table")
    quarantine = (decode_spots(messages, keep=["topic", "partition", "offset", "timestamp", "value"])
                  .where(F.col("reject_reason").isNotNull())
                  .select("topic", "partition", "offset", "timestamp", "value", "reject_reason").distinct())
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return typed


def spot_average_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean USD spot price per one-minute window of message time."""
    return W.spot_window_stats(M.usd_spots(_spots(spark, data_dir)), "1 minute")


def spot_ohlc_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open/high/low/close of the USD spot price."""
    return W.spot_hourly_bars(M.usd_spots(_spots(spark, data_dir)))


def spot_implied_fx_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly USD-per-unit rates implied by spot prices in several currencies."""
    decoded = M.decoded_spots(_spots(spark, data_dir)).where(F.col("reject_reason").isNull())
    return W.implied_fx(decoded)


def spot_price_snapshot_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest USD spot price at every one-second tick."""
    spots = M.usd_spots(_spots(spark, data_dir)).select(
        F.lit("USD").alias("currency"), "timestamp", "partition", "offset", F.col("amount").alias("price"))
    snap = fixed_cadence_snapshot(spots, by=["currency"], every_seconds=1, until=None)
    return snap.select("tick", F.col("price").alias("amount"), "as_of")


def spot_key_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot messages whose key differs from the producer-clock time of their timestamp."""
    clock_s = local_second_of_day("timestamp", EASTERN_OFFSET_SECONDS)
    staged = _spots(spark, data_dir).select(
        "topic", "partition", "offset", F.try_validate_utf8(F.col("key").cast("string")).alias("key_time"),
        clock_s.alias("_clock_s")).distinct()
    staged = staged.withColumn("clock", clock_text(F.col("_clock_s")))
    valid = F.col("key_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    key_s = (F.substring("key_time", 1, 2).cast("int") * 3600 + F.substring("key_time", 4, 2).cast("int") * 60
             + F.substring("key_time", 7, 2).cast("int"))
    diff = F.pmod(F.col("_clock_s") - key_s + 43200, F.lit(86400)) - 43200
    return (staged.where(~F.col("key_time").eqNullSafe(F.col("clock")))
            .select("topic", "partition", "offset", "key_time", "clock",
                    F.when(F.coalesce(valid, F.lit(False)), diff).cast("int").alias("diff_seconds")))


def spot_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot re-sends: messages repeating key, value and create time under another offset."""
    return repeated_messages(_spots(spark, data_dir), ["key", "value"])


def spot_publish(ticks: DataFrame, currency: str = "USD", topic: str = SPOT_TOPIC,
                 offset_seconds: int = EASTERN_OFFSET_SECONDS) -> DataFrame:
    """Spot messages of one currency: key = producer-clock ``HH:mm:ss``, value = ``CUR 123.45``."""
    rows = M.instrument_filter(ticks.dropDuplicates(["seq"]), "currency", [currency]).where(
        F.col("amount").isNotNull())
    return rows.select("seq", spot_key(F.col("ts"), offset_seconds).alias("key"),
                       spot_value(F.col("currency"), F.col("amount")).alias("value"),
                       F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                       F.col("seq").alias("offset"), F.col("ts").alias("timestamp"),
                       F.lit(0).alias("timestampType"))


def spot_poll_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot producer: publish polled USD spot prices as keyed text messages."""
    out = run_folder(spark, "spot_topic")
    messages = spot_publish(read_table(spark, data_dir, "spot_ticks"))
    topic_write(messages, out)
    return spark.read.parquet(out).select(F.col("offset").alias("seq"), "key", "value", "topic", "timestamp")


# Reference SQL (DuckDB) over views named after the tables.
TOPIC_INGEST_SQL = DECODED_SPOTS_SQL

AVERAGE_1M_SQL = f"""
SELECT date_trunc('minute', "timestamp") AS window_start, count(*) AS n,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average, min(amount) AS min_amount, max(amount) AS max_amount
FROM ({USD_SPOTS_SQL}) s GROUP BY 1
"""

OHLC_1H_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour,
       arg_min(amount, (epoch_us("timestamp"), "partition", "offset")) AS open, max(amount) AS high,
       min(amount) AS low, arg_max(amount, (epoch_us("timestamp"), "partition", "offset")) AS close, count(*) AS n
FROM ({USD_SPOTS_SQL}) s GROUP BY 1
"""

IMPLIED_FX_1H_SQL = f"""
WITH m AS (
  SELECT date_trunc('hour', "timestamp") AS hour, currency, CAST(sum(amount) AS DOUBLE) / count(*) AS a
  FROM ({DECODED_SPOTS_SQL}) s WHERE reject_reason IS NULL GROUP BY 1, 2)
SELECT c.hour, c.currency, u.a AS usd_avg, c.a AS cur_avg, u.a / c.a AS usd_per_unit
FROM m c JOIN m u ON u.hour = c.hour AND u.currency = 'USD' WHERE c.currency <> 'USD'
"""

KEY_CLOCK_CHECK_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM spot_topic),
k AS (
  SELECT topic, "partition", "offset", try(decode(key)) AS key_time,
         CAST(((epoch_us("timestamp") // 1000000 - 18000) % 86400 + 86400) % 86400 AS INTEGER) AS cs
  FROM m),
c AS (SELECT *, printf('%02d:%02d:%02d', cs // 3600, (cs // 60) % 60, cs % 60) AS clock FROM k)
SELECT topic, "partition", "offset", key_time, clock,
  CASE WHEN regexp_full_match(key_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
    CAST(((cs - (CAST(substr(key_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(key_time, 4, 2) AS INTEGER) * 60
                 + CAST(substr(key_time, 7, 2) AS INTEGER)) + 43200) % 86400 + 86400) % 86400 - 43200 AS INTEGER)
  END AS diff_seconds
FROM c WHERE key_time IS DISTINCT FROM clock
"""

RESEND_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM spot_topic),
g AS (SELECT *, min(("partition", "offset")) OVER (PARTITION BY key, value, "timestamp") AS o FROM m)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       o[1] AS original_partition, o[2] AS original_offset
FROM g WHERE ("partition", "offset") <> o
"""

POLL_PUBLISH_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM spot_ticks WHERE currency = 'USD' AND amount IS NOT NULL),
k AS (SELECT *, CAST(((epoch_us(ts) // 1000000 - 18000) % 86400 + 86400) % 86400 AS INTEGER) AS cs FROM t)
SELECT seq, encode(printf('%02d:%02d:%02d', cs // 3600, (cs // 60) % 60, cs % 60)) AS key,
       encode(currency || ' ' || CAST(amount AS VARCHAR)) AS value, 'btc-spot' AS topic,
       make_timestamp(epoch_us(ts)) AS "timestamp"
FROM k
"""
