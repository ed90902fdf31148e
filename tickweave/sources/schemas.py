"""Declared schemas of the feed's records.

Readers apply these instead of inferring, so a drifted file fails loudly at
scan time and Spark can prune columns from the declared set.
"""

from pyspark.sql import types as T

# Message record, with the column names of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Polled stock quotes as landed by the quote poller.
QUOTE_TICKS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(18, 6)),
    T.StructField("trade_time", T.StringType()),
])

# Polled bitcoin spot prices as landed by the spot poller.
SPOT_TICKS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

# Keyed trade table written by the persister; key (stock_symbol, trade_time).
TRADE_SCHEMA = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("trade_time", T.StringType()),
    T.StructField("trade_price", T.DecimalType(18, 6)),
])

# Executed trades with their volume.
TRADE_PRINTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(18, 6)),
    T.StructField("volume", T.LongType()),
])

# Symbols each quote poller is asked to fetch.
WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("topic_name", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

# Decoded quote message.
DECODED_QUOTE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(18, 6)),
    T.StructField("trade_time", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

# Decoded spot message.
DECODED_SPOT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key_time", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("reject_reason", T.StringType()),
])

MESSAGE_KEY = ["topic", "partition", "offset"]
TRADE_KEY = ["stock_symbol", "trade_time"]
