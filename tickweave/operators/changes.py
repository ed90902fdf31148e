"""How each quote's price changes against the quote before."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.timeparts import millis_between
from .sequences import DEFAULT_BUCKET_SECONDS, add_previous, time_bucket

# Default alert rule: a move of more than 5% within one minute.
SPIKE_THRESHOLD = 0.05
SPIKE_WINDOW_MS = 60_000


def price_changes(valid: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each valid quote against the symbol's preceding valid quote; nulls for a first quote."""
    rows = valid.select("topic", "partition", "offset", "symbol", "timestamp", "price")
    prev = add_previous(rows, by=["symbol"], carry=["price", "timestamp"],
                           bucket=time_bucket("timestamp", bucket_seconds))
    ret = F.when(F.col("prev_price") != 0, (F.col("price") / F.col("prev_price")).cast("double") - 1)
    return prev.select("topic", "partition", "offset", "symbol", "timestamp", "price", "prev_price",
                       ret.alias("ret"), millis_between("timestamp", "prev_timestamp").alias("gap_ms"))


def spikes(rets: DataFrame, threshold: float = SPIKE_THRESHOLD, within_ms: int = SPIKE_WINDOW_MS) -> DataFrame:
    """Quotes that moved more than ``threshold`` within ``within_ms`` of the previous one."""
    return (rets.where((F.col("gap_ms") <= within_ms) & (F.abs("ret") > threshold))
            .select("topic", "partition", "offset", "symbol", "timestamp", "price", "prev_price", "ret",
                    F.when(F.col("ret") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))
