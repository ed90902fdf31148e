"""The live feed and the tables that streams keep, on quotes made up for the tests."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from tickweave.plans import streams
from tickweave.sources.schemas import MESSAGE_SCHEMA, QUOTE_TICKS_SCHEMA
from tickweave.sources.topics import read_table

T0 = dt.datetime(2024, 1, 2, 15, 0, 0)


def latest_prices(ticks, watched, start):
    """The trade table that all priced ticks of watched symbols give."""
    table, last = dict(start), {}
    for seq, ts, symbol, price, trade_time in {row[0]: row for row in ticks}.values():
        key = (symbol, trade_time)
        if symbol in watched and price is not None and (ts, seq) > last.get(key, (dt.datetime.min, -1)):
            last[key], table[key] = (ts, seq), price
    return table


def test_live_run_equals_a_plain_loop(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "quote_ticks").collect()
    watched = {r["symbol"] for r in read_table(spark, odd_dir, "watchlist").collect() if r["topic_name"] == "equity-quotes"}
    start = {tuple(r)[:2]: r[2] for r in read_table(spark, odd_dir, "trade_history").collect()}
    rows = streams.quote_feed_live_run(spark, odd_dir).collect()
    assert len(rows) == len({tuple(r)[:2] for r in rows})
    assert {tuple(r)[:2]: r[2] for r in rows} == latest_prices(ticks, watched, start)


def _ticks(first, n):
    return [(i, T0 + dt.timedelta(seconds=40 * i - (900 if i % 7 == 0 else 0)), f"S{i % 3}",
             None if i % 5 == 4 else Decimal(i), f"3:0{i % 4}PM") for i in range(first, first + n)]
