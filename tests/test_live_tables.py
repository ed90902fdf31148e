"""Copies across batches, failing sinks and repeated merges, on quotes made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tickweave.operators import messages as M
from tickweave.operators.models import minute_features
from tickweave.plans.trades import persist_batch
from tickweave.sources.schemas import MESSAGE_SCHEMA, TRADE_SCHEMA
from tickweave.sources.versions import current_table

T0 = dt.datetime(2024, 1, 2, 15, 0, 0)


def _quote(offset, price, minutes=0):
    body = b'[{"StockSymbol":"AAA","LastTradePrice":"%s","LastTradeTime":"3:00PM"}]' % price
    return (None, body, "quotes", 0, offset, T0 + dt.timedelta(minutes=minutes), 0)


def _stream(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i}")
        for name in os.listdir(f"{folder}/{i}"):
            os.utime(f"{folder}/{i}/{name}", (time.time() - 1000 + 10 * i,) * 2)
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


def test_merging_again_into_the_same_table_changes_nothing(spark, tmp_path):
    quotes = spark.createDataFrame([_quote(0, b"10"), _quote(1, b"20"), _quote(2, b"x")], MESSAGE_SCHEMA)
    stored = spark.createDataFrame([], TRADE_SCHEMA)
    target, quarantine = str(tmp_path / "table"), str(tmp_path / "rejects")
    actions, tables = [], []
    for _ in range(2):
        report = persist_batch(quotes, stored, target, quarantine)
        actions.append([r["action"] for r in report.collect()])
        tables.append(current_table(spark, target).collect())
    assert actions == [["insert"], ["same"]]
    assert tables[0] == tables[1] and tables[0][0]["trade_price"] == 20
    assert current_table(spark, quarantine).count() == 1


def test_only_an_adjacent_minute_gives_a_label(spark):
    minutes = [0, 1, 2, 3, 5]
    quotes = spark.createDataFrame([_quote(i, b"%d" % (10 + i), m) for i, m in enumerate(minutes)], MESSAGE_SCHEMA)
    rows = minute_features(M.valid_quotes(quotes), lags=1).orderBy("minute").collect()
    assert [(r["minute"].minute, r["label"]) for r in rows] == [(1, 1.0), (2, 1.0)]
