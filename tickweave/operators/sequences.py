"""Order-dependent operators that stay parallel when one group is huge.

Spark evaluates a window ``partitionBy(g).orderBy(t)`` with each group in one
task, so a symbol holding a third of the feed would land on one executor.
These helpers split each group into time (or offset) buckets: the window runs
per (group, bucket), and the value that crosses a bucket boundary comes from
a small per-bucket table (one row per group and bucket) joined back. Work per
task is bounded by the bucket width, and the per-bucket table grows with the
time span, not with the number of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..functions.timeparts import MICROS_PER_SECOND
from ..session import work_root

# Message order within a topic.
MESSAGE_ORDER = ("timestamp", "partition", "offset")
# Default bucket width for splitting one group's rows into parallel tasks. Most symbols are
# quoted a few times an hour: in narrower buckets, the per-bucket table would be as large as the rows.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str = "timestamp", seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Epoch-aligned bucket number of an instant."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * MICROS_PER_SECOND))


def add_previous(df: DataFrame, by: list[str], carry: list[str], bucket: Column,
                 order=MESSAGE_ORDER, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the preceding row.

    Rows are ordered by ``order`` within each ``by`` group; the first row of a
    group gets nulls. ``bucket`` must not decrease along ``order`` (a time or
    offset bucket). ``by`` columns must be non-null.
    """
    order = list(order)
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    local = staged.select("*", F.row_number().over(w).alias("_rn"),
                          *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last = (staged.groupBy(*by, "_bucket")
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    carry_in = last.select(*by, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = local.join(carry_in, [*by, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in carry])


def add_next(df: DataFrame, by: list[str], carry: list[str], bucket: Column,
             order=MESSAGE_ORDER, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the following row.

    The mirror of ``add_previous``: the last row of a group gets nulls.
    """
    order = list(order)
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    local = staged.select("*", F.lead(F.lit(True)).over(w).isNull().alias("_is_last"),
                          *[F.lead(c).over(w).alias(f"_lead_{c}") for c in carry])
    first = (staged.groupBy(*by, "_bucket")
             .agg(F.min_by(F.struct(*carry), F.struct(*order)).alias("_first")))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    carry_in = first.select(*by, "_bucket", F.lead("_first").over(wb).alias("_carry"))
    joined = local.join(carry_in, [*by, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_is_last"), F.col("_carry")[c]).otherwise(F.col(f"_lead_{c}")).alias(prefix + c)
          for c in carry])


def add_running_max(df: DataFrame, by: list[str], value: str, bucket: Column, order,
                    name: str, exclusive: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows up to this one in ``order``.

    ``exclusive`` leaves the current row out. Nulls are ignored; the result is
    null when no earlier (or current) row has a value.
    """
    order = list(order)
    staged = df.withColumn("_bucket", bucket)
    end = -1 if exclusive else 0
    w = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = staged.select("*", F.max(value).over(w).alias("_local_max"))
    per_bucket = staged.groupBy(*by, "_bucket").agg(F.max(value).alias("_bucket_max"))
    wb = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_bucket.select(*by, "_bucket", F.max("_bucket_max").over(wb).alias("_carry"))
    joined = local.join(carry_in, [*by, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest("_local_max", "_carry").alias(name))


def add_position(df: DataFrame, by: list[str], bucket: Column, order=MESSAGE_ORDER, name: str = "position") -> DataFrame:
    """Add ``name``: each row's place in its ``by`` group, from 1 without gaps.

    Rows are numbered within their bucket, after the rows of all earlier buckets.
    """
    staged = df.withColumn("_bucket", bucket)
    local = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (staged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(*by, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (staged.withColumn("_local", local).join(before, [*by, "_bucket"])
            .select(*df.columns, (F.col("_before") + F.col("_local")).alias(name)))


def segmented_ewm(seg: np.ndarray, x: np.ndarray, alpha: float, carry=None, chunk: int = 512):
    """Row-by-row EWMA over consecutive segments of a sorted array, vectorized.

    ``seg`` labels segments (equal labels are contiguous). Each segment starts
    from its first value (``y_-1 = x_0``), except the first segment when
    ``carry = (y_prev, n_prev)`` continues a segment from an earlier batch.
    Returns (y, position within segment). Rows are processed in chunks of at
    most ``chunk`` rows, and so short that the closed form never overflows; chunks
    of one segment are chained through their boundary values.
    """
    n = len(x)
    d = 1.0 - alpha
    # Prices are scaled by up to d ** -chunk: at most e ** 300.
    if d < 1:
        chunk = max(1, min(chunk, int(300 / -math.log(d)))) if d > 0 else 1
    if n == 0:
        return np.empty(0), np.empty(0, dtype="int64")
    starts = np.r_[True, seg[1:] != seg[:-1]]
    seg_id = np.cumsum(starts) - 1
    seg_start = np.flatnonzero(starts)
    pos = np.arange(n) - seg_start[seg_id]
    if carry is not None:
        pos[seg_id == 0] += int(carry[1])
    chunk_starts = starts | (pos % chunk == 0)
    chunk_id = np.cumsum(chunk_starts) - 1
    c_start = np.flatnonzero(chunk_starts)
    q = np.arange(n) - c_start[chunk_id]
    # Zero-started local sums within a chunk: a * sum_k d^(q_i - q_k) x_k.
    scaled = pd.Series(x * d ** (-q.astype("float64")))
    csum = scaled.groupby(chunk_id).cumsum().to_numpy()
    local = alpha * csum * d ** q.astype("float64")
    # Value entering each chunk: the segment's first price, the carry, or the previous chunk's end.
    n_chunks = len(c_start)
    y_in = np.empty(n_chunks)
    first_chunk_of_seg = starts[c_start]
    c_len = np.diff(np.r_[c_start, n])
    c_last = c_start + c_len - 1
    for c in range(n_chunks):
        if first_chunk_of_seg[c]:
            if c == 0 and carry is not None:
                y_in[c] = float(carry[0])
            else:
                y_in[c] = x[c_start[c]]
        else:
            y_in[c] = local[c_last[c - 1]] + d ** c_len[c - 1] * y_in[c - 1]
    y = local + d ** (q + 1).astype("float64") * y_in[chunk_id]
    return y, pos


def ewma(rows: DataFrame, alpha: float, by: str = "symbol", value: str = "price",
         bucket_seconds: int = 60, order=MESSAGE_ORDER) -> DataFrame:
    """Exponentially weighted moving average, updated row by row, per group.

    The first row of a group gives its own value; each later row gives
    ``alpha * value + (1 - alpha) * previous``, in doubles. The recurrence is
    linear, so each (group, time bucket) is scanned on its own, starting from
    its first value, and then corrected by the true average entering the
    bucket: ``true_j = local_j + (1 - alpha)^(j + 1) * (carry - first value)``.

    The local scan runs over hash partitions of (group, bucket), sorted, as a
    streaming pass over Arrow batches with state carried between batches, so
    memory does not depend on how many rows one bucket holds. The carries come
    from a per-bucket summary (one row per group and bucket).
    """
    order = list(order)
    decay = 1.0 - alpha
    keep = rows.columns
    spark = rows.sparkSession
    staged = (rows.withColumn("_bucket", time_bucket("timestamp", bucket_seconds).cast("long"))
              .withColumn("_x", F.col(value).cast("double")))
    out_schema = T.StructType(list(staged.schema.fields) + [
        T.StructField("_local", T.DoubleType()), T.StructField("_pos", T.LongType())])

    def scan(batches):
        carry_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf[by].to_numpy(), pdf["_bucket"].to_numpy()))
            codes = pd.factorize(pd.Series(keys, dtype="object"))[0]
            first_carry = carry if carry_key is not None and keys[0] == carry_key else None
            y, pos = segmented_ewm(codes, pdf["_x"].to_numpy(dtype="float64"), alpha, first_carry)
            pdf["_local"] = y
            pdf["_pos"] = pos
            carry_key, carry = keys[-1], (y[-1], pos[-1] + 1)
            yield pdf

    local = (staged.repartition(by, "_bucket")
             .sortWithinPartitions(by, "_bucket", *order)
             .mapInPandas(scan, out_schema))
    work_root(spark)
    local = local.checkpoint()
    summary_schema = T.StructType([
        T.StructField(by, rows.schema[by].dataType), T.StructField("_bucket", T.LongType()),
        T.StructField("_carry", T.DoubleType()), T.StructField("_x0", T.DoubleType())])

    def carry_across(pdf: pd.DataFrame) -> pd.DataFrame:
        # Buckets of one group in time order; rows here are buckets, not messages.
        pdf = pdf.sort_values("_bucket")
        carry = np.empty(len(pdf))
        prev = float(pdf["_first"].iloc[0])
        for i, (n, first, last) in enumerate(zip(pdf["_n"], pdf["_first"], pdf["_last"])):
            carry[i] = prev
            prev = float(last) + decay ** int(n) * (prev - float(first))
        return pd.DataFrame({by: pdf[by].to_numpy(), "_bucket": pdf["_bucket"].to_numpy(),
                             "_carry": carry, "_x0": pdf["_first"].to_numpy(dtype="float64")})

    summary = (local.groupBy(by, "_bucket")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min_by("_local", "_pos").alias("_first"),
                    F.max_by("_local", "_pos").alias("_last")))
    carries = summary.groupBy(by).applyInPandas(carry_across, summary_schema)
    joined = local.join(carries, [by, "_bucket"])
    factor = F.exp((F.col("_pos") + 1) * F.lit(math.log(decay))) if decay > 0 else F.lit(0.0)
    return joined.select(*keep, (F.col("_local") + factor * (F.col("_carry") - F.col("_x0"))).alias("ewma"))
