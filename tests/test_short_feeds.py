"""Reports on short and odd feeds. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.operators.models import direction_model, hourly_forecast
from tickweave.operators.sequences import segmented_ewm
from tickweave.plans.analytics import return_correlation_top20
from tickweave.sources.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 2, 15, 0, 0)


def _spots(spark, prices):
    return spark.createDataFrame([(T0 + dt.timedelta(hours=h), float(p)) for h, p in prices],
                                 "timestamp timestamp, amount double")


def test_forecast_after_a_silent_hour_and_on_few_hours(spark):
    prices = [(h, 100 + h + h % 3) for h in range(30) if h != 28]
    last = hourly_forecast(_spots(spark, prices)).orderBy(F.desc("hour")).first()
    assert last["hour"] == T0 + dt.timedelta(hours=30) and 120 < last["forecast"] < 140 and last["actual"] is None
    for n in (1, 2, 3, 5):
        last = hourly_forecast(_spots(spark, [(h, 7 + h) for h in range(n)])).orderBy(F.desc("hour")).first()
        assert last["forecast"] == 6 + n
    assert hourly_forecast(_spots(spark, [])).count() == 0


def test_direction_model_on_two_quotes(spark):
    quotes = spark.createDataFrame([("t", 0, i, T0, "A", "3:00PM") for i in range(2)],
                                   "topic string, partition int, offset long, timestamp timestamp, symbol string, trade_time string")
    _, _, report = direction_model(quotes.withColumn("price", F.lit(5).cast("decimal(18,6)")))
    assert [tuple(r) for r in report.collect()] == [("train", 0, None, None, None), ("test", 0, None, None, None)]


@pytest.mark.parametrize("alpha", [0.001, 0.1, 0.9, 0.999999, 1.0])
def test_moving_average_for_any_weight(alpha):
    x = np.random.default_rng(0).uniform(1, 1000, 1500)
    want, y = [], x[0]
    for value in x:
        y = alpha * value + (1 - alpha) * y
        want.append(y)
    found, _ = segmented_ewm(np.zeros(len(x)), x, alpha)
    assert np.allclose(found, want, rtol=1e-9)


def test_correlation_leaves_out_returns_of_zero_prices(spark, tmp_path):
    rng, rows = np.random.default_rng(2), []
    level = 100 + np.cumsum(rng.normal(size=80))
    for name, prices in {b"A": level, b"B": 2 * level}.items():
        for i, price in enumerate(prices):
            text = b"0" if name == b"A" and i in (20, 50) else b"%.4f" % price
            rows.append((None, b'[{"StockSymbol":"%s","LastTradePrice":"%s"}]' % (name, text), "t", 0, len(rows),
                         T0 + dt.timedelta(minutes=i), 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "quote_topic.parquet"))
    row = return_correlation_top20(spark, str(tmp_path)).first()
    assert row["shared"] == 75 and row["corr"] == pytest.approx(1, abs=1e-4)
