"""Quote and spot decoding on hand-written payloads, and encode/decode round trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tickweave.functions.quotes import decode_quotes, quote_value

# Payloads made up for the test: valid, borderline and malformed quote messages.
QUOTE_CASES = [
    (b'[{"StockSymbol":"AAA","LastTradePrice":"100.00","LastTradeTime":"9:30AM"}]', "AAA", "100.000000", None),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"104.50","LastTradeTime":"9:31AM","Extra":"x"}]', "AAA", "104.500000", None),
    (b'[{"StockSymbol":"BBB","LastTradePrice":"20.50"},{"StockSymbol":"CCC","LastTradePrice":"999"}]', "BBB", "20.500000", None),
    (b'[{"StockSymbol":"BBB","LastTradePrice":21,"LastTradeTime":"9:32AM"}]', "BBB", "21.000000", None),
    (b'[{"StockSymbol":', None, None, "bad_payload"),
    (b'USD 605.10', None, None, "bad_payload"),
    (b'null', None, None, "bad_payload"),
    (b'[]', None, None, "bad_payload"),
    (b'{"StockSymbol":"AAA","LastTradePrice":"1.5"}', None, None, "bad_payload"),
    (b"[{'LastTradePrice':'3'}]", None, None, "bad_payload"),
    (b'[{"StockSymbol":"AAA\xff\xfe","LastTradePrice":"4.00"}]', None, None, "bad_payload"),
    (None, None, None, "bad_payload"),
    (b'\xff', None, None, "bad_payload"),
    (b'[{"StockSymbol":"AAA"}]', "AAA", None, "missing_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":null}]', "AAA", None, "missing_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":""}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"1,234.50"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"1.5d"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"n/a"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"NaN"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":true}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"1e12"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"1.5\\n"}]', "AAA", None, "bad_price"),
    (b'[{"StockSymbol":"AAA","LastTradePrice":" 1.5 "}]', "AAA", "1.500000", None),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"1e3"}]', "AAA", "1000.000000", None),
    (b'[{"LastTradePrice":"2.5"}]', None, "2.500000", None),
    (b'[{"StockSymbol":"AAA","LastTradePrice":"0.0078125"}]', "AAA", "0.007813", None),
    (b'[{"StockSymbol":" aaa ","LastTradePrice":"-0.5"}]', " aaa ", "-0.500000", None),
]


def test_quote_decode_golden_rows(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(QUOTE_CASES)], "offset long, value binary")
    got = {r["offset"]: r for r in decode_quotes(df).collect()}
    for i, (_, symbol, price, reason) in enumerate(QUOTE_CASES):
        row = got[i]
        assert row["reject_reason"] == reason, (i, row)
        assert row["price"] == (Decimal(price) if price else None), (i, row)
        if reason in (None, "missing_price", "bad_price"):
            assert row["symbol"] == symbol, (i, row)


def test_quote_encode_decode_round_trip(spark):
    # Quotes made up for the test, with a null trade time and non-ASCII text.
    rows = [("AAA", Decimal("1.5"), "9:30AM"), ("ＹＱＫ", Decimal("0.000001"), None),
            ('Q"UOTE', Decimal("999999.123456"), "12:05PM")]
    df = spark.createDataFrame(rows, "symbol string, price decimal(18,6), trade_time string")
    msgs = df.select("symbol", "price", "trade_time",
                     quote_value(F.col("symbol"), F.col("price"), F.col("trade_time")).alias("value"))
    back = decode_quotes(msgs, keep=["symbol", "price", "trade_time"]).collect()
    assert len(back) == 3
    for r in back:
        assert r["reject_reason"] is None


def test_quote_value_layout(spark):
    df = spark.createDataFrame([("AAA", Decimal("100"), None)], "s string, p decimal(18,6), t string")
    value = df.select(quote_value(F.col("s"), F.col("p"), F.col("t"))).first()[0]
    assert bytes(value) == b'[{"StockSymbol":"AAA","LastTradePrice":"100.000000","LastTradeTime":null}]'


# Spot values made up for the test, as the spot topic carries them.
SPOT_CASES = [
    (b"USD 605.10", "USD", "605.10", None), (b"JPY 6400000", "JPY", "6400000.00", None),
    (b"USD 1.005", "USD", "1.01", None), (b"", None, None, "bad_value"), (b"USD", None, None, "bad_value"),
    (b"USD 1,234.50", None, None, "bad_value"), (b"605.10", None, None, "bad_value"),
    (b"usd 605.10", None, None, "bad_value"), (b"USD  605.10", None, None, "bad_value"),
    (b"605.10 USD", None, None, "bad_value"), (None, None, None, "bad_value"), (b"USD 1.\n", None, None, "bad_value"),
]
