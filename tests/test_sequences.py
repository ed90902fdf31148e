"""Bucketed order-dependent operators against brute-force sequential versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickweave.operators import messages as M
from tickweave.operators import sequences as SQ
from tickweave.plans import analytics
from tickweave.sources.topics import read_table


def _brute_ewm(seg, x, alpha):
    out, prev, last = np.empty(len(x)), None, object()
    for i, (s, v) in enumerate(zip(seg, x)):
        if s != last:
            prev = v
        prev = alpha * v + (1 - alpha) * prev
        out[i], last = prev, s
    return out


def test_segmented_ewm_matches_loop():
    rng = np.random.default_rng(3)
    for _ in range(25):
        n = int(rng.integers(1, 4000))
        seg = np.sort(rng.integers(0, int(rng.integers(1, 40)), n))
        x = rng.uniform(0.01, 5000, n)
        y, _ = SQ.segmented_ewm(seg, x, 0.1, chunk=int(rng.integers(2, 700)))
        assert np.allclose(y, _brute_ewm(seg, x, 0.1), rtol=1e-11)


def test_segmented_ewm_carry_continues_segment():
    x = np.random.default_rng(4).uniform(1, 100, 3000)
    seg = np.zeros(3000, dtype=int)
    full, _ = SQ.segmented_ewm(seg, x, 0.1)
    a, pa = SQ.segmented_ewm(seg[:1234], x[:1234], 0.1)
    b, pb = SQ.segmented_ewm(seg[1234:], x[1234:], 0.1, carry=(a[-1], pa[-1] + 1))
    assert np.allclose(np.r_[a, b], full, rtol=1e-12) and pb[0] == 1234


def _sequential_ewma(pdf: pd.DataFrame, alpha: float) -> dict:
    pdf = pdf.sort_values(["symbol", "timestamp", "partition", "offset"], kind="mergesort")
    out = {}
    for _, g in pdf.groupby("symbol", sort=False):
        prev = None
        for r in g.itertuples(index=False):
            p = float(r.price)
            prev = p if prev is None else alpha * p + (1 - alpha) * prev
            out[(r.topic, r.partition, r.offset)] = prev
    return out


def test_ewma_matches_sequential_scan(spark, odd_dir):
    got = analytics.ewma_price_by_symbol(spark, odd_dir).toPandas()
    valid = M.valid_quotes(read_table(spark, odd_dir, "quote_topic")).where(F.col("symbol").isNotNull()).toPandas()
    want = _sequential_ewma(valid, analytics.EWMA_ALPHA)
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert abs(r.ewma - want[(r.topic, r.partition, r.offset)]) <= 1e-9 * max(1.0, abs(r.ewma))


def test_previous_and_running_max_cross_buckets(spark):
    # Rows made up for the test: one hot key spread over many one-second buckets,
    # a quiet key with a single row, and equal timestamps broken by offset.
    base = dt.datetime(2024, 1, 1)
    rows = [("hot", base + dt.timedelta(milliseconds=137 * i), 0, i, float(i % 17)) for i in range(400)]
    rows += [("hot", base + dt.timedelta(milliseconds=137 * 5), 1, 0, 99.0), ("quiet", base, 0, 0, 1.0)]
    df = spark.createDataFrame(rows, "g string, timestamp timestamp, partition int, offset long, v double")
    bucket = SQ.time_bucket("timestamp", 1)
    prev = SQ.add_previous(df, ["g"], ["v", "offset"], bucket).toPandas()
    rmax = SQ.add_running_max(df, ["g"], "v", bucket, ["timestamp", "partition", "offset"], "m", exclusive=True).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "timestamp", "partition", "offset", "v"]).sort_values(
        ["g", "timestamp", "partition", "offset"], kind="mergesort")
    pdf["pv"] = pdf.groupby("g")["v"].shift(1)
    pdf["pm"] = pdf.groupby("g")["v"].transform(lambda s: s.shift(1).cummax())
    merged = pdf.merge(prev, on=["g", "partition", "offset"]).merge(rmax, on=["g", "partition", "offset"])
    assert len(merged) == len(rows)
    assert ((merged["pv"].isna() & merged["prev_v"].isna()) | (merged["pv"] == merged["prev_v"])).all()
    assert ((merged["pm"].isna() & merged["m"].isna()) | (merged["pm"] == merged["m"])).all()


def test_returns_bucket_width_does_not_change_result(spark, odd_dir):
    valid = M.valid_quotes(read_table(spark, odd_dir, "quote_topic")).where(F.col("symbol").isNotNull())
    a = analytics.returns(valid, bucket_seconds=1).orderBy("topic", "partition", "offset").collect()
    b = analytics.returns(valid, bucket_seconds=86400).orderBy("topic", "partition", "offset").collect()
    assert a == b


def test_snapshot_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = analytics.quote_price_snapshot_1m(spark, data_dir).toPandas()
    valid = (M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
             .select("symbol", "timestamp", "partition", "offset", "price").toPandas())
    valid = valid.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
    until = valid["timestamp"].max().ceil("min")
    expected = 0
    for sym, g in valid.groupby("symbol"):
        ticks = pd.date_range(g["timestamp"].min().ceil("min"), until, freq="min")
        expected += len(ticks)
        idx = np.searchsorted(g["timestamp"].to_numpy(), ticks.to_numpy(), side="right") - 1
        want = pd.DataFrame({"tick": ticks, "price": g["price"].to_numpy()[idx],
                             "as_of": g["timestamp"].to_numpy()[idx]})
        mine = got[got["symbol"] == sym].sort_values("tick")
        assert len(mine) == len(want), sym
        assert (mine["price"].to_numpy() == want["price"].to_numpy()).all(), sym
        assert (mine["as_of"].to_numpy() == want["as_of"].to_numpy()).all(), sym
    assert len(got) == expected


def test_spot_snapshot_matches_brute_force(spark, data_root):
    from tickweave.plans import spots
    data_dir = f"{data_root}/sf0.001"
    got = spots.spot_price_snapshot_1s(spark, data_dir).toPandas().sort_values("tick")
    usd = M.usd_spots(read_table(spark, data_dir, "spot_topic")).toPandas().sort_values(
        ["timestamp", "partition", "offset"], kind="mergesort")
    ticks = pd.date_range(usd["timestamp"].min().ceil("s"), usd["timestamp"].max().ceil("s"), freq="s")
    idx = np.searchsorted(usd["timestamp"].to_numpy(), ticks.to_numpy(), side="right") - 1
    assert len(got) == len(ticks)
    assert (got["amount"].to_numpy() == usd["amount"].to_numpy()[idx]).all()
    assert (got["tick"].to_numpy() == ticks.to_numpy()).all()
