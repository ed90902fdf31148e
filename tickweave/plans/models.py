"""Model jobs: symbol clusters, next-minute direction, quote anomalies, spot forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import messages as M
from ..operators import models as MD
from ..operators.changes import price_changes
from ..session import landed
from ..sources.topics import read_table


def _valid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())


def symbol_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of symbols with similar daily return patterns."""
    return MD.return_clusters(_valid_symbols(spark, data_dir))


def next_minute_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of next-minute direction; train and held-out accuracy and AUC."""
    _, _, summary = MD.direction_model(_valid_symbols(spark, data_dir))
    return summary


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid quote scored by the z-score of its return under its symbol's recent returns.

    Quotes that name no symbol have no history and no score.
    """
    valid = landed(M.valid_quotes(read_table(spark, data_dir, "quote_topic")), "valid_quotes")     # read several times
    changes = price_changes(valid.where(F.col("symbol").isNotNull()))
    nameless = valid.where(F.col("symbol").isNull()).select("topic", "partition", "offset", "symbol", "timestamp", "price")
    return MD.anomaly_scores(landed(changes.unionByName(nameless, allowMissingColumns=True), "price_changes"))


def spot_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour mean USD spot forecasts on held-out hours, plus the hour after the data."""
    return MD.hourly_forecast(M.usd_spots(read_table(spark, data_dir, "spot_topic")))
