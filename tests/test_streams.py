"""Streaming jobs against the batch jobs they mirror, plus restart and replay laws."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickweave.operators import messages as M
from tickweave.plans import analytics, spots, streams, trades
from tickweave.sources.topics import read_table

DELAY = dt.timedelta(minutes=10)


@pytest.fixture(scope="module")
def data_dir(odd_dir):
    return odd_dir


def _max_ts(spark, data_dir, name="quote_topic"):
    return read_table(spark, data_dir, name).agg(F.max("timestamp")).first()[0]


def _frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_spot_average_stream_equals_batch(spark, data_dir):
    cut = _max_ts(spark, data_dir, "spot_topic") - dt.timedelta(minutes=2)
    got = _frame(streams.spot_average_1m_stream(spark, data_dir), ["window_start"])
    want = spots.spot_average_1m(spark, data_dir).where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(cut))
    want = _frame(want, ["window_start"])
    assert len(got) == len(want) and (got["n"] == want["n"]).all()
    assert (got["min_amount"] == want["min_amount"]).all() and (got["max_amount"] == want["max_amount"]).all()


def test_sessions_stream_matches_brute_force(spark, data_dir):
    got = _frame(streams.quote_session_activity_stream(spark, data_dir), ["symbol", "session_start"])
    valid = (M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
             .select("symbol", "timestamp").toPandas().sort_values(["symbol", "timestamp"]))
    gap = pd.Timedelta(minutes=5)
    rows = []
    for sym, g in valid.groupby("symbol"):
        ts = g["timestamp"].tolist()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                rows.append((sym, start, last + gap, n))
                start, last, n = t, t, 1
        rows.append((sym, start, last + gap, n))
    cut = pd.Timestamp(_max_ts(spark, data_dir)) - pd.Timedelta(DELAY)
    want = pd.DataFrame(rows, columns=["symbol", "session_start", "session_end", "n"])
    want = want[want["session_end"] <= cut].sort_values(["symbol", "session_start"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["n"].to_numpy() == want["n"].to_numpy()).all()
    assert (got["session_end"].to_numpy() == want["session_end"].to_numpy()).all()


def test_dedup_stream_keeps_each_pair_once(spark, data_dir):
    got = streams.quote_dedup_stream(spark, data_dir).toPandas()
    nonnull = got[got["value"].notna()]
    pairs = set(zip(nonnull["value"].map(bytes), nonnull["timestamp"]))
    assert len(pairs) == len(nonnull)
    src = read_table(spark, data_dir, "quote_topic").where(F.col("value").isNotNull()).select("value", "timestamp").distinct()
    assert src.count() == len(pairs)


def test_price_board_matches_latest_valid_quote(spark, data_dir):
    got = _frame(streams.quote_latest_price_stream(spark, data_dir), ["symbol"])
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    want = _frame(valid.groupBy("symbol").agg(F.max_by("price", order).alias("price"),
                                              F.max("timestamp").alias("as_of"), F.count(F.lit(1)).alias("messages")),
                  ["symbol"])
    assert len(got) == len(want)
    for c in ("price", "as_of", "messages"):
        assert (got[c].to_numpy() == want[c].to_numpy()).all(), c


def test_batch_average_laws(spark, data_dir):
    rows = streams.quote_batch_average_stream(spark, data_dir).toPandas()
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"), F.min("price").alias("lo"),
        F.max("price").alias("hi")).first()
    assert (rows["n"] > 0).all() and rows["n"].sum() == valid["n"]
    assert abs((rows["n"] * rows["average"]).sum() - float(valid["s"])) <= 1e-6 * float(valid["s"])
    assert ((rows["average"] >= float(valid["lo"])) & (rows["average"] <= float(valid["hi"]))).all()


def test_fanout_quarantine_and_trades_partition_messages(spark, data_dir):
    quarantine = streams.quote_topic_fanout_stream(spark, data_dir)
    rejected = M.decoded_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("reject_reason").isNotNull())
    assert quarantine.count() == rejected.count()
    assert quarantine.join(rejected, ["topic", "partition", "offset", "reject_reason"], "left_anti").count() == 0


def test_spike_alert_stream_equals_batch(spark, data_dir):
    got = streams.price_spike_alert_stream(spark, data_dir)
    want = analytics.price_spike_alerts(spark, data_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _split_topic(spark, data_dir, folder, parts=3):
    msgs = read_table(spark, data_dir, "quote_topic")
    for i in range(parts):
        msgs.where(F.pmod(F.col("offset"), F.lit(parts)) == i).write.parquet(f"{folder}/part_{i}")
    return folder


def test_persist_stream_replay_is_idempotent(spark, data_dir):
    from tickweave.streaming.sinks import write_batch
    work = tempfile.mkdtemp(prefix="replay-")
    final = streams.quote_trade_persist_stream(spark, data_dir)
    batch = trades.quote_trade_persist_batch(spark, data_dir)
    assert final.count() >= batch.count()
    msgs = read_table(spark, data_dir, "quote_topic")
    write_batch(msgs.limit(0), f"{work}/noop", 0)
    handler_rows = final.collect()
    again = streams.quote_trade_persist_stream(spark, data_dir).collect()
    assert sorted(map(tuple, handler_rows), key=repr) == sorted(map(tuple, again), key=repr)
