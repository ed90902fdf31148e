"""Hand-worked results on six made-up quote messages.

Messages made up for the test (one topic, partition 0, 2024-01-01 UTC):
offset 0 at 00:00:00 AAA 100.00 9:30AM; 1 at 00:00:01 the same quote again;
2 at 00:00:04.999 AAA 103.00 9:30AM; 3 at 00:00:05 AAA 104.50 9:31AM with an
extra member; 4 at 00:00:06 BBB 20.50 9:31AM followed by a second quote;
5 at 00:00:16 BBB 21 (a JSON number) 9:32AM.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest

from tickweave.operators import messages as M
from tickweave.operators import windows as W
from tickweave.sources.schemas import MESSAGE_SCHEMA
from tickweave.sources.topics import topic_scan

T0 = dt.datetime(2024, 1, 1)
PAYLOADS = [
    (0, 0, b'[{"StockSymbol":"AAA","LastTradePrice":"100.00","LastTradeTime":"9:30AM"}]'),
    (1, 1000, b'[{"StockSymbol":"AAA","LastTradePrice":"100.00","LastTradeTime":"9:30AM"}]'),
    (2, 4999, b'[{"StockSymbol":"AAA","LastTradePrice":"103.00","LastTradeTime":"9:30AM"}]'),
    (3, 5000, b'[{"StockSymbol":"AAA","LastTradePrice":"104.50","LastTradeTime":"9:31AM","Extra":"x"}]'),
    (4, 6000, b'[{"StockSymbol":"BBB","LastTradePrice":"20.50","LastTradeTime":"9:31AM"},'
              b'{"StockSymbol":"CCC","LastTradePrice":"999"}]'),
    (5, 16000, b'[{"StockSymbol":"BBB","LastTradePrice":21,"LastTradeTime":"9:32AM"}]'),
]


def _rows(offsets):
    return [(None, v, "equity-quotes", 0, o, T0 + dt.timedelta(milliseconds=ms), 0)
            for o, ms, v in PAYLOADS if o in offsets]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(_rows(range(6)), MESSAGE_SCHEMA)


def test_five_second_windows(messages):
    got = [(r["window_start"], r["n"], r["price_sum"], r["average"])
           for r in W.window_stats(M.valid_quotes(messages), "5 seconds").orderBy("window_start").collect()]
    assert got == [(T0, 3, Decimal("303.000000"), 101.0),
                   (T0 + dt.timedelta(seconds=5), 2, Decimal("125.000000"), 62.5),
                   (T0 + dt.timedelta(seconds=15), 1, Decimal("21.000000"), 21.0)]


def _files(spark, groups):
    """One parquet file per group, with increasing modification times."""
    folder = tempfile.mkdtemp(prefix="golden-topic-")
    now = time.time() - 1000
    for i, offsets in enumerate(groups):
        path = f"{folder}/batch{i}"
        spark.createDataFrame(_rows(offsets), MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (now + i * 10, now + i * 10))
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))
