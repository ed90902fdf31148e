"""Message-level operators: distinct messages, decoded quotes and spots, rejects.

A topic dump may hold exact copies of a message (same topic, partition and
offset). Every job counts a message once, so ``distinct_messages`` is the
first step. Decoding runs before the de-duplication where possible so that
the shuffle carries the narrow decoded columns, not payload bytes.

Stored rows that share (topic, partition, offset) are whole copies, so
decoded rows are de-duplicated with ``distinct()``: a hash aggregate over
all columns with a map-side combine. ``dropDuplicates`` on the key would
carry the string columns through ``first()`` and force a sort aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.quotes import decode_quotes
from ..functions.spot import decode_spots
from ..functions.timeparts import epoch_seconds_decimal
from ..sources.schemas import MESSAGE_KEY


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); stored copies count once."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decoded_quotes(messages: DataFrame) -> DataFrame:
    """Every distinct quote message, decoded."""
    return decode_quotes(messages).distinct()


def valid_quotes(messages: DataFrame) -> DataFrame:
    """Distinct quote messages that decode to a price."""
    return decode_quotes(messages).where(F.col("reject_reason").isNull()).drop("reject_reason").distinct()


def quote_rejects(messages: DataFrame) -> DataFrame:
    """Distinct rejected quote messages with their raw value and reason."""
    decoded = decode_quotes(messages, keep=["topic", "partition", "offset", "timestamp", "value"])
    return (decoded.where(F.col("reject_reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "value", "reject_reason").distinct())


def split_quotes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of the decoded distinct messages."""
    return valid_quotes(messages), quote_rejects(messages)


def decoded_spots(messages: DataFrame) -> DataFrame:
    """Every distinct spot message, decoded."""
    return decode_spots(messages).distinct()


def usd_spots(messages: DataFrame, currency: str = "USD") -> DataFrame:
    """Distinct, well-formed spot prices in one currency."""
    return (decode_spots(messages).where(F.col("reject_reason").isNull() & (F.col("currency") == currency))
            .select("topic", "partition", "offset", "timestamp", "currency", "amount").distinct())


def instrument_filter(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (exact match)."""
    return df.where(F.col(column).isin(list(values)))


def average_messages(averages: DataFrame, mean: Column, at: str, offset: Column | None = None,
                     topic: str = "equity-averages", partition: int = 0) -> DataFrame:
    """Average messages: unkeyed JSON ``{"timestamp": <epoch s>, "average": <mean>}``.

    The timestamp, from column ``at``, is an exact decimal so it prints plainly. No symbol
    and no count are published. Unless ``offset`` says otherwise, a stored message's offset
    is the time in microseconds, which no two windows share.
    """
    offset = F.unix_micros(at) if offset is None else offset
    return averages.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(epoch_seconds_decimal(at).alias("timestamp"), mean.alias("average"))).cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), offset.cast("long").alias("offset"),
        F.col(at).alias("timestamp"), F.lit(0).alias("timestampType"))
