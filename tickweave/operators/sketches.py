"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F


def approx_distinct(rows: DataFrame, by: list, item: str, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct ``item`` values per group from theta sketches.

    A theta sketch is exact until it holds ``2^lg_nom_entries`` values and
    keeps a fixed size after; sketches merge map-side, so memory per group
    never grows with the number of rows. Sketches skip empty text, so every
    value gets a letter in front.
    """
    return (rows.groupBy(*by).agg(F.theta_sketch_agg(F.concat(F.lit("="), F.col(item).cast("string")), lg_nom_entries).alias("_sk"))
            .select(*by, F.theta_sketch_estimate("_sk").cast("long").alias("approx_" + item)))


def approx_quantiles(rows: DataFrame, by: list, value: str, probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each is a value of the group.

    ``percentile_approx`` keeps a fixed-size summary per group with rank
    error about n / ``accuracy``.
    """
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(rows: DataFrame, by: str, item: str, tracked: int = 10_000,
                  min_share: float = 0.02) -> DataFrame:
    """Items holding at least about ``min_share`` of their group's rows, with estimated counts.

    One aggregate reads the rows once: a frequent-items sketch of at most
    ``tracked`` items per group, merged map-side, beside the exact group total.
    A count is off by well under a thousandth of the total. Null items are left out.
    """
    most = math.ceil(2 / min_share)     # no more than 1 / min_share items can hold such a share
    top = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(tracked))
    found = rows.where(F.col(item).isNotNull()).groupBy(by).agg(top.alias("_top"), F.count(F.lit(1)).alias("total"))
    return (found.select(by, "total", F.explode("_top").alias("_x"))
            .select(by, F.col("_x.item").alias(item), F.col("_x.count").alias("approx_count"), "total")
            .where(F.col("approx_count") >= F.col("total") * F.lit(min_share)))
