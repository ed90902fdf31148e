"""Feed-quality reports over stored topics: copies, re-sends, lateness, drift.

Payload bytes never travel through a shuffle here: grouping on message
content uses two independent 64-bit fingerprints of the bytes (plus their
length), which keeps the shuffle narrow at any payload size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.quotes import ARRAY_START, utf8_text
from ..functions.text import canonical_symbol
from ..functions.timeparts import floor_to, millis_between
from .sequences import add_running_max


def fingerprint(*cols) -> list[Column]:
    """Two independent 64-bit hashes of the given columns; nulls are skipped."""
    return [F.xxhash64(*cols), F.xxhash64(F.lit("tickweave"), *cols)]


def repeated_messages(messages: DataFrame, content: list[str]) -> DataFrame:
    """Re-sends: distinct messages sharing ``content`` bytes and create time.

    Null content matches only null. For each group of two or more, the
    member with the least (partition, offset) is the original; every other
    member is listed with the original's partition and offset. Stored copies
    are dropped after the content is reduced to fingerprints, so neither
    shuffle carries payload bytes.
    """
    fp = [F.length(c) for c in content] + [F.isnull(c) for c in content] + fingerprint(*content)
    keyed = messages.select("topic", "partition", "offset", "timestamp",
                            *[x.alias(f"_k{i}") for i, x in enumerate(fp)]).distinct()
    group = ["timestamp", *[f"_k{i}" for i in range(len(fp))]]
    w = Window.partitionBy(*group)
    first = F.min(F.struct("partition", "offset")).over(w)
    ranked = keyed.select("topic", "partition", "offset", "timestamp", first.alias("_orig"))
    return (ranked.where(F.struct("partition", "offset") != F.col("_orig"))
            .select("topic", "partition", "offset", "timestamp",
                    F.col("_orig.partition").alias("original_partition"),
                    F.col("_orig.offset").alias("original_offset")))


def exact_copies(messages: DataFrame) -> DataFrame:
    """Offsets stored more than once, and whether all their rows are identical."""
    cols = ["key", "value", "timestamp", "timestampType"]
    h1, h2 = fingerprint(*cols, *[F.isnull(c) for c in cols])
    agg = (messages.groupBy("topic", "partition", "offset")
           .agg(F.count(F.lit(1)).alias("stored"),
                F.min(h1).alias("_a1"), F.max(h1).alias("_b1"),
                F.min(h2).alias("_a2"), F.max(h2).alias("_b2")))
    return agg.where(F.col("stored") > 1).select(
        "topic", "partition", "offset", "stored",
        ((F.col("_a1") == F.col("_b1")) & (F.col("_a2") == F.col("_b2"))).alias("same"))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, copies, offset range, gaps, time span."""
    per_offset = (messages.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_t0"),
                       F.max("timestamp").alias("_t1")))
    agg = (per_offset.groupBy("topic", "partition")
           .agg(F.sum("_rows").alias("stored_rows"), F.count(F.lit(1)).alias("messages"),
                F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts")))
    return agg.select("topic", "partition", "stored_rows", "messages",
                      (F.col("stored_rows") - F.col("messages")).alias("copies"),
                      "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                      "first_ts", "last_ts")


def late_messages(messages: DataFrame, threshold_ms: int = 1000,
                  offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Messages created more than ``threshold_ms`` before a message ahead of them.

    ``ahead`` is the greatest create time among earlier offsets of the same
    topic partition: a running maximum computed per offset range with the
    maximum of earlier ranges carried in, so a hot partition is still split
    across tasks.
    """
    bucket = F.floor(F.col("offset") / F.lit(offsets_per_bucket))
    ahead = add_running_max(messages.select("topic", "partition", "offset", "timestamp"),
                            by=["topic", "partition"], value="timestamp", bucket=bucket,
                            order=["offset"], name="ahead", exclusive=True)
    lateness = millis_between("ahead", "timestamp")
    return (ahead.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_ms"))
            .where(F.col("lateness_ms") > threshold_ms))


def payload_fields(decoded_with_value: DataFrame) -> DataFrame:
    """Members seen in element 0 of well-formed payloads, with message counts and share.

    ``decoded_with_value`` holds decoded messages with ``value`` and
    ``reject_reason`` (stored copies allowed). A message counts when its payload
    is a JSON array with an object at element 0, whatever follows it there.
    Copies are dropped once each message is reduced to a fingerprint of its member list;
    each list itself travels once.
    """
    text = utf8_text(F.col("value"))
    array = text.rlike(ARRAY_START) & F.try_parse_json(text).isNotNull()
    candidates = decoded_with_value.where(
        F.col("reject_reason").isNull() | (F.col("reject_reason") != "bad_payload") | array)
    keys = F.array_distinct(F.json_object_keys(F.get_json_object(utf8_text(F.col("value")), "$[0]")))
    considered = candidates.select("topic", "partition", "offset", keys.alias("keys")).where(F.col("keys").isNotNull())
    h1, h2 = fingerprint("keys")
    # Two rows a message: one with its key, and one with the list, equal for all that have it.
    rows = considered.select(h1.alias("h1"), h2.alias("h2"), F.explode(F.array(
        F.struct("topic", "partition", "offset", F.lit(None).cast("array<string>").alias("keys")),
        F.struct(F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                 F.lit(None).cast("long").alias("offset"), "keys"))).alias("x")).select("h1", "h2", "x.*").distinct()
    lists = (rows.groupBy("h1", "h2", "keys").agg(F.count("offset").alias("n"))
             .groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.first("keys", ignorenulls=True).alias("keys")))
    # A null entry per list counts the considered messages in the same pass.
    fields = lists.select("n", F.explode(F.concat("keys", F.array(F.lit(None).cast("string")))).alias("field"))
    counts = fields.groupBy("field").agg(F.sum("n").alias("messages"))
    # One row per member name: the window below spans a handful of rows.
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy())
    return (counts.select("field", "messages", total.alias("_total"))
            .where(F.col("field").isNotNull())
            .select("field", "messages", (F.col("messages") / F.col("_total")).cast("double").alias("share")))


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Messages, null values and payload bytes per topic partition and hour.

    Stored copies are dropped after each message is reduced to its size.
    """
    sized = messages.select("topic", "partition", "offset", "timestamp",
                            F.col("value").isNull().alias("_null"), F.octet_length("value").alias("_size")).distinct()
    return (sized.groupBy("topic", "partition", floor_to("timestamp", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("_null").cast("long")).alias("null_values"),
                 F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("value_bytes"),
                 F.max("_size").cast("int").alias("max_value_bytes")))


def symbol_variants(valid: DataFrame) -> DataFrame:
    """Symbols written several ways (case, padding, Unicode width) with counts.

    Counting by exact symbol comes first, so the canonical form is computed
    once per distinct symbol; the per-canonical window spans only the
    distinct spellings of one symbol.
    """
    counts = (valid.where(F.col("symbol").isNotNull())
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("messages")))
    canon = counts.select("symbol", canonical_symbol(F.col("symbol")).alias("canonical"), "messages")
    w = Window.partitionBy("canonical")
    return (canon.select("symbol", "canonical", "messages", F.count(F.lit(1)).over(w).alias("variants"))
            .where(F.col("variants") > 1))
