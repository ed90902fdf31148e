"""Jobs whose work must grow no faster than the feed: read once, shuffle little."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickweave.operators import audits, markets as K, messages as M, windows
from tickweave.operators.histories import rebuilt_topic
from tickweave.plans import analytics, markets, models
from tickweave.sources import schemas

T0 = dt.datetime(2024, 1, 8, 14, 59, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def made_dir(spark, tmp_path_factory):
    """A feed made up for these tests: 3,000 quotes, one a second, of three symbols and of none."""
    root = str(tmp_path_factory.mktemp("feed"))
    symbol = F.when(F.col("id") % 4 < 3, F.concat(F.lit('"S'), F.col("id") % 4, F.lit('"'))).otherwise("null")
    value = F.concat(F.lit('[{"StockSymbol":'), symbol, F.lit(',"LastTradePrice":"'), F.col("id") % 7 + 1,
                     F.lit('","LastTradeTime":"9:30AM","Note":"'), F.repeat(F.lit("a long remark "), 20), F.lit('"}]'))
    messages = spark.range(0, 3000, 1, 4).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("quotes").alias("topic"),
        (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("id")).alias("timestamp"), F.lit(0).alias("timestampType"))
    messages.select(*schemas.MESSAGE_SCHEMA.fieldNames()).write.parquet(f"{root}/quote_topic.parquet")
    prints = spark.range(100).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("id") * 30).alias("ts"),
        F.lit(" s1").alias("symbol"), F.lit(2).alias("price"), F.lit(10).alias("volume"))
    prints.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRADE_PRINTS_SCHEMA]).write.parquet(
        f"{root}/trade_prints.parquet")
    return root


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sliding_average_copies_no_slide_into_its_windows(spark):
    """Quotes around an hour's end, in pairs and alone, against adding up every window."""
    seconds = [0, 1, 4, 5, 59, 60, 61, 130, 3595, 3600, 3604, 3659, 9000]
    rows = [("A", i + 1, s) for i, s in enumerate(seconds)] + [("B", 3, 62), (None, 1, 5)]
    valid = spark.createDataFrame(rows, "symbol string, p int, s int").select(
        "symbol", F.col("p").cast("decimal(18,6)").alias("price"),
        F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("s")).alias("timestamp"))
    want = defaultdict(list)
    for symbol, price, second in rows:
        at = int(T0.timestamp()) + second
        for start in range((at // 5 - 11) * 5, at + 1, 5):
            if symbol:
                want[symbol, start, start + 60].append(price)
    found = windows.sliding_symbol_average(valid)
    got = found.select("symbol", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "n", "average").collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: (r[3], pytest.approx(r[4])) for r in got} == {k: (len(v), sum(v) / len(v)) for k, v in want.items()}
    assert "Expand" not in plan(found)


@pytest.mark.parametrize("job", [markets.trade_quote_check, models.quote_anomaly_model, analytics.quote_price_snapshot_1m])
def test_quotes_are_decoded_once(spark, made_dir, job):
    """What is returned reads decoded quotes; it doesn't parse the payloads again."""
    found = job(spark, made_dir)
    assert "from_json" not in plan(found)
    assert found.count() > 0


def test_trades_find_the_last_quote_of_an_instant(spark, made_dir):
    """Made-up trades and quotes, each stored twice, some without a symbol or with a blank one."""
    def at(column):
        return F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col(column))

    trade_rows = [(1, 10, "a "), (2, 7300, "A"), (3, 10, None), (4, 10, " "), (5, 1, "A"), (6, 10, "B")] * 2
    prints = spark.createDataFrame(trade_rows, "seq long, s int, symbol string").select(
        "seq", at("s").alias("ts"), "symbol", F.lit(6).cast("decimal(18,6)").alias("price"), F.lit(1).alias("volume"))
    quote_rows = [("A", 5, 0, 2), ("A", 5, 1, 3), ("A", 20, 2, 4), (None, 5, 3, 5), ("", 5, 4, 6)] * 2
    quotes = spark.createDataFrame(quote_rows, "symbol string, s int, offset long, p int").select(
        "symbol", at("s").alias("timestamp"), F.lit(0).alias("partition"), "offset",
        F.col("p").cast("decimal(18,6)").alias("price"))
    found = K.trades_against_quotes(prints, quotes)
    got = found.select("seq", "symbol", F.col("quote_price").cast("int"), "deviation").collect()
    assert sorted(map(tuple, got)) == [(1, "a ", 3, 1.0), (2, "A", 4, 0.5), (3, None, None, None),
                                       (4, " ", 6, 0.0), (5, "A", None, None), (6, "B", None, None)]
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(f"{made_dir}/quote_topic.parquet")
    assert plan(K.last_of_each_instant(M.valid_quotes(messages))).count("Aggregate") == 1


def test_member_lists_are_not_kept_for_every_message(spark):
    """Copies are found by short rows: message keys lie beside a fingerprint, not beside the list."""
    rows = [("t", 0, i // 2, b'[{"a":1,"b":null}]' if i % 4 < 2 else b'[{"a":2}]', None) for i in range(40)]
    decoded = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, reject_reason string")
    found = audits.payload_fields(decoded)
    assert {tuple(r) for r in found.collect()} == {("a", 20, 1.0), ("b", 10, 0.5)}
    assert "xxhash64(keys" in plan(found)


def test_a_topic_is_rebuilt_from_one_reading(spark, made_dir):
    """Made-up damage: every message stored twice, and every third sent again later under another offset."""
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(f"{made_dir}/quote_topic.parquet")
    resent = messages.where("offset % 3 = 0").withColumn("offset", F.col("offset") + 10_000)
    found = rebuilt_topic(messages.union(messages).union(resent))
    rows = found.select("partition", "new_offset", "offset").orderBy("partition", "new_offset").collect()
    assert list(map(tuple, rows)) == [(p, i, 2 * i + p) for p in (0, 1) for i in range(1500)]
    assert "Relation" not in plan(found)
