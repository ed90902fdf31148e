"""Feed-quality jobs: topic dumps, copies, re-sends, lateness, drift, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.quotes import VALID_QUOTES_SQL, decode_quotes
from ..functions.timeparts import EASTERN_OFFSET_SECONDS, local_second_of_day, utc_day
from ..operators import audits as A
from ..operators import messages as M
from ..operators.histories import rebuilt_topic
from ..session import run_folder
from ..sources.topics import read_table, topic_write


def _both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_topic").unionByName(read_table(spark, data_dir, "spot_topic"))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, stored rows, copies, missing offsets, time span."""
    return A.partition_summary(_both_topics(spark, data_dir))


def topic_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets stored more than once, and whether the stored rows are identical."""
    return A.exact_copies(_both_topics(spark, data_dir))


def topic_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic partition and hour of message time."""
    return A.hourly_throughput(_both_topics(spark, data_dir))


def quote_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote re-sends: same payload and create time under another offset."""
    msgs = read_table(spark, data_dir, "quote_topic").where(F.col("value").isNotNull())
    return A.repeated_messages(msgs, ["value"])


def quote_topic_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean quote topic: no copies or re-sends, creation order, unbroken offsets.

    The new folder holds whole messages under their new offsets, each file in order of
    creation, ready to be replayed.
    """
    rebuilt = rebuilt_topic(read_table(spark, data_dir, "quote_topic"))
    topic_write(rebuilt.drop("offset").withColumnRenamed("new_offset", "offset"), run_folder(spark, "rebuilt_topic"))
    return rebuilt.select("topic", "partition", "new_offset", "offset", "timestamp", "value")


def quote_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote messages created over a second before a message ahead of them in their partition."""
    msgs = M.distinct_messages(read_table(spark, data_dir, "quote_topic").select(
        "topic", "partition", "offset", "timestamp"))
    return A.late_messages(msgs)


def quote_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which members appear in element 0 of quote payloads, and how often."""
    decoded = decode_quotes(read_table(spark, data_dir, "quote_topic"), keep=["topic", "partition", "offset", "value"])
    return A.payload_fields(decoded)


def symbol_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols written several ways: case, surrounding spaces, Unicode width."""
    return A.symbol_variants(M.valid_quotes(read_table(spark, data_dir, "quote_topic")))


def _watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist").select("symbol").distinct()


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched symbol: valid quotes received, first and last seen."""
    seen = (M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("messages"),
                                   F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    return (_watched(spark, data_dir).join(seen, "symbol", "left")
            .select("symbol", F.coalesce("messages", F.lit(0)).alias("messages"), "first_seen", "last_seen"))


def unwatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols quoted on the topic that no watchlist row names."""
    counts = (M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("messages")))
    return counts.join(_watched(spark, data_dir), "symbol", "left_anti")


def trade_time_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each quote's last trade time lags its message time, per day."""
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic"))
    pattern = r"^(1[0-2]|[1-9]):([0-5][0-9])(AM|PM)\z"
    tt = F.col("trade_time")
    ok = F.coalesce(tt.rlike(pattern), F.lit(False))
    hour12 = F.regexp_extract(tt, pattern, 1).cast("int")
    minute = F.regexp_extract(tt, pattern, 2).cast("int")
    pm = F.regexp_extract(tt, pattern, 3) == "PM"
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    trade_minute = hour24 * 60 + minute
    clock_minute = F.floor(local_second_of_day("timestamp", EASTERN_OFFSET_SECONDS) / 60)
    lag = F.pmod(clock_minute - trade_minute + 720, F.lit(1440)) - 720
    return (valid.select(utc_day("timestamp").alias("day"), F.when(ok, lag).cast("int").alias("lag_minutes"))
            .groupBy("day", "lag_minutes").agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB) over views named after the tables.
_ALL_ROWS_SQL = "SELECT * FROM quote_topic UNION ALL SELECT * FROM spot_topic"

PARTITION_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS stored_rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       make_timestamp(min(epoch_us("timestamp"))) AS first_ts, make_timestamp(max(epoch_us("timestamp"))) AS last_ts
FROM ({_ALL_ROWS_SQL}) a GROUP BY 1, 2
"""

TOPIC_REBUILD_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM quote_topic),
k AS (SELECT *, row_number() OVER (PARTITION BY value, "timestamp" ORDER BY "partition", "offset") AS nth FROM m)
SELECT topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "timestamp", "offset") - 1 AS new_offset,
       "offset", "timestamp", value
FROM k WHERE nth = 1 OR value IS NULL
"""

EXACT_COPIES_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS stored,
       count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS same
FROM ({_ALL_ROWS_SQL}) a GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

THROUGHPUT_HOURLY_SQL = f"""
SELECT topic, "partition", make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour,
       count(*) AS messages, count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, CAST(max(octet_length(value)) AS INTEGER) AS max_value_bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({_ALL_ROWS_SQL}) a) m GROUP BY 1, 2, 3
"""

RESEND_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_topic WHERE value IS NOT NULL),
g AS (SELECT *, min(("partition", "offset")) OVER (PARTITION BY value, "timestamp") AS o FROM m)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       o[1] AS original_partition, o[2] AS original_offset
FROM g WHERE ("partition", "offset") <> o
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", epoch_us("timestamp") AS us
           FROM quote_topic),
a AS (SELECT *, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM m)
SELECT topic, "partition", "offset", make_timestamp(us) AS "timestamp", (ahead - us) // 1000 AS lateness_ms
FROM a WHERE (ahead - us) // 1000 > 1000
"""

WATCHLIST_COVERAGE_SQL = f"""
SELECT w.symbol, count(v.symbol) AS messages, min(v."timestamp") AS first_seen, max(v."timestamp") AS last_seen
FROM (SELECT DISTINCT symbol FROM watchlist) w LEFT JOIN ({VALID_QUOTES_SQL}) v ON v.symbol = w.symbol
GROUP BY w.symbol
"""

UNWATCHED_SQL = f"""
SELECT symbol, count(*) AS messages FROM ({VALID_QUOTES_SQL}) v
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY symbol
"""

TRADE_TIME_LAG_SQL = f"""
WITH v AS (
  SELECT CAST("timestamp" AS DATE) AS day, trade_time,
         CAST((((epoch_us("timestamp") // 1000000 - 18000) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS clock
  FROM ({VALID_QUOTES_SQL}) q),
p AS (
  SELECT day, clock,
    CASE WHEN regexp_full_match(trade_time, '(1[0-2]|[1-9]):[0-5][0-9](AM|PM)') THEN
      (CAST(split_part(trade_time, ':', 1) AS INTEGER) % 12 + CASE WHEN suffix(trade_time, 'PM') THEN 12 ELSE 0 END) * 60
      + CAST(substr(split_part(trade_time, ':', 2), 1, 2) AS INTEGER) END AS tm
  FROM v)
SELECT day, CAST(CASE WHEN tm IS NOT NULL THEN ((clock - tm + 720) % 1440 + 1440) % 1440 - 720 END AS INTEGER) AS lag_minutes,
       count(*) AS n
FROM p GROUP BY 1, 2
"""
