"""Feeds with zero prices, empty symbols and other values that once broke a report.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickweave.functions.quotes import decode_quotes
from tickweave.operators import audits, models, sketches
from tickweave.plans import analytics, feed, spots
from tickweave.sources import schemas as S

T0 = dt.datetime(2024, 1, 9, 15, 0, tzinfo=dt.timezone.utc)


def messages(spark, topic, rows):
    """rows: (seconds after T0, value text) or (seconds, value text, key text)."""
    data = [((r[2].encode() if len(r) > 2 else None), r[1].encode(), topic, 0, i, T0 + dt.timedelta(seconds=r[0]), 0)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, S.MESSAGE_SCHEMA)


def quote(symbol, price, time="10:00AM"):
    return json.dumps([{"StockSymbol": symbol, "LastTradePrice": price, "LastTradeTime": time}])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    quotes = [(60 * i, quote(s, p)) for i, p in enumerate(["10", "0.00", "12", "13"]) for s in ("A", "B")]
    quotes += [(600, json.dumps([{"LastTradePrice": "5"}])), (601, quote("C", "7", "10:00AM\n"))]
    messages(spark, "equity-quotes", quotes).write.parquet(f"{root}/quote_topic.parquet")
    messages(spark, "btc-spot", [(0, "USD 0.00", "10:00:00"), (30, "EUR 0.00", "10:00:30\n"), (60, "USD 40000.00", "10:01:00")]
             ).write.parquet(f"{root}/spot_topic.parquet")
    return root


@pytest.mark.parametrize("job", [analytics.symbol_daily_volatility, analytics.return_correlation_top20,
                                 analytics.quote_price_in_btc, spots.spot_implied_fx_1h])
def test_zero_prices_do_not_stop_a_report(spark, folder, job):
    assert job(spark, folder).count() > 0


def test_snapshot_runs_to_the_last_valid_message(spark, folder):
    last = analytics.quote_price_snapshot_1m(spark, folder).where("symbol = 'A'").agg(F.max("tick")).first()[0]
    assert last == dt.datetime(2024, 1, 9, 15, 11)


def test_unquoted_prices_keep_their_digits(spark):
    text = '[{"StockSymbol":"A","LastTradePrice":123456789012.123456}]'
    assert str(decode_quotes(messages(spark, "t", [(0, text)])).first()["price"]) == "123456789012.123456"


def test_trailing_line_break_is_no_clock_time(spark, folder):
    row = spots.spot_key_clock_check(spark, folder).collect()
    assert [r["diff_seconds"] for r in row if r["key_time"].endswith("\n")] == [None]
    lags = feed.trade_time_lag_profile(spark, folder).where("lag_minutes is not null")
    assert lags.agg(F.sum("n")).first()[0] == 8


def test_empty_symbol_counts_as_a_value(spark):
    rows = spark.createDataFrame([(1, ""), (1, "A"), (1, "B")], "h int, symbol string")
    assert sketches.approx_distinct(rows, ["h"], "symbol").first()[1] == 3


def test_copies_that_swap_a_null_differ(spark):
    rows = [(None, b"x", "t", 0, 0, T0, 0), (b"x", None, "t", 0, 0, T0, 0)]
    assert audits.exact_copies(spark.createDataFrame(rows, S.MESSAGE_SCHEMA)).first()["same"] is False


def test_fields_count_whatever_follows_element_0(spark):
    rows = messages(spark, "t", [(0, '[{"a":1},5]'), (1, '[{"a":1}]')])
    decoded = decode_quotes(rows, keep=["topic", "partition", "offset", "timestamp", "value"])
    assert [tuple(r) for r in audits.payload_fields(decoded).collect()] == [("a", 2, 1.0)]


def test_clusters_keep_every_symbol(spark, folder):
    rows = decode_quotes(spark.read.parquet(f"{folder}/quote_topic.parquet")).where("reject_reason is null")
    found = {r["symbol"]: r["cluster"] for r in models.return_clusters(rows).collect()}
    assert found == {"A": None, "B": None, "C": None}
