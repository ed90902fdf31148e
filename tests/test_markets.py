"""Price histories, clean topics and market tables against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickweave.operators import markets as K
from tickweave.operators import messages as M
from tickweave.operators.histories import price_history, rebuilt_topic
from tickweave.plans import markets
from tickweave.sources.topics import read_table

T0 = dt.datetime(2024, 1, 2, 15, 0, 0)


def canonical(symbol):
    return unicodedata.normalize("NFKC", symbol).strip().upper()


@pytest.mark.parametrize("seconds", [1, 60, 10_000_000])
def test_price_history_of_a_busy_symbol(spark, seconds):
    """Quotes made up for the test: one symbol has most of them, and prices come back."""
    prices = [1, 1, 2, 2, 2, 1, 3, 3, 3, 3, 3, 3, 1]
    quotes = [("A", Decimal(prices[i * i % 13]), T0 + dt.timedelta(seconds=7 * (i // 2)), i % 2, i) for i in range(200)]
    quotes += [("B", Decimal(5), T0, 0, 1000), (None, Decimal(5), T0, 0, 1001)]
    rows = spark.createDataFrame(quotes, "symbol string, price decimal(18,6), timestamp timestamp, partition int, offset long")
    want, a = [], sorted((q for q in quotes if q[0] == "A"), key=lambda q: q[2:])
    runs = [list(run) for _, run in itertools.groupby(a, key=lambda q: q[1])]
    for i, run in enumerate(runs):
        want.append(("A", i + 1, run[0][1], run[0][2], runs[i + 1][0][2] if i + 1 < len(runs) else None, len(run)))
    found = price_history(rows.repartition(5), seconds).orderBy("symbol", "version").collect()
    assert list(map(tuple, found)) == want + [("B", 1, Decimal(5), T0, None, 1)]


def test_rebuilding_a_rebuilt_topic_changes_nothing(spark, odd_dir):
    once = rebuilt_topic(read_table(spark, odd_dir, "quote_topic")).drop("offset").withColumnRenamed("new_offset", "offset")
    once = once.checkpoint()
    again = rebuilt_topic(once)
    assert again.where("offset != new_offset").count() == 0 and again.count() == once.count() > 0


def test_every_trade_has_its_latest_quote(spark, odd_dir):
    valid = M.valid_quotes(read_table(spark, odd_dir, "quote_topic")).where("symbol is not null").collect()
    quotes = {}
    for q in valid:
        quotes.setdefault(canonical(q["symbol"]), []).append((q["timestamp"], q["partition"], q["offset"], q["price"]))
    trades = {r["seq"]: r for r in read_table(spark, odd_dir, "trade_prints").collect()}
    found = markets.trade_quote_check(spark, odd_dir).collect()
    assert len(found) == len(trades)
    for row in found[::7]:
        trade = trades[row["seq"]]
        before = [q for q in quotes.get(canonical(trade["symbol"]), []) if q[0] <= trade["ts"]]
        at, _, _, price = max(before) if before else (None,) * 4
        assert tuple(row)[:6] == (*[trade[c] for c in ("seq", "symbol", "ts", "price")], price, at)
        if trade["price"] is None or not price:
            assert row["deviation"] is None
        else:
            assert row["deviation"] == pytest.approx(float(trade["price"]) / float(price) - 1)


def test_beta_ignores_zero_prices_and_missing_hours(spark):
    """Hours made up for the test: the stock moves twice as much as bitcoin."""
    hour = lambda i: T0 + dt.timedelta(hours=i)
    move = [((i * 7) % 5 - 2) / 100 for i in range(60)]
    level = list(itertools.accumulate(move))
    bitcoin = [(hour(i), 100 * 2.718281828459045 ** x) for i, x in enumerate(level)]
    stock = [("S", hour(i), 0.0 if i == 20 else 10 * 2.718281828459045 ** (2 * x)) for i, x in enumerate(level) if i != 40]
    flat = [("F", hour(i), 5.0) for i in range(60)] + [("short", hour(i), 5.0 + i) for i in range(3)]
    found = K.bitcoin_beta(spark.createDataFrame(stock + flat, "symbol string, hour timestamp, close double"),
                           spark.createDataFrame(bitcoin, "hour timestamp, close double"))
    rows = {r["symbol"]: tuple(r)[1:] for r in found.collect()}
    assert rows["S"] == (55, pytest.approx(2), pytest.approx(1))
    assert rows["F"] == (59, pytest.approx(0), None) and rows["short"] == (2, None, None)
