"""Sketches, publishers, profiles and models checked against exact or brute-force results."""

from __future__ import annotations

import json
import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickweave.operators import messages as M
from tickweave.plans import analytics, feed, models
from tickweave.sources.topics import read_table


@pytest.fixture(scope="module")
def data_dir(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def valid_pdf(spark, data_dir):
    return (M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
            .toPandas())


def test_approx_distinct_symbols_within_bounds(spark, data_dir, valid_pdf):
    got = analytics.approx_distinct_symbols_hourly(spark, data_dir).toPandas()
    exact = valid_pdf.groupby(valid_pdf["timestamp"].dt.floor("h"))["symbol"].nunique()
    assert len(got) == len(exact)
    for r in got.itertuples(index=False):
        true = exact[pd.Timestamp(r.hour)]
        if true < 100:
            assert r.approx_symbols == true
        else:
            assert abs(r.approx_symbols - true) <= 0.05 * true


def test_approx_quantiles_rank_bounds(spark, data_dir, valid_pdf):
    got = analytics.approx_price_quantiles_daily(spark, data_dir).toPandas()
    groups = {k: np.sort(g["price"].astype(float).to_numpy())
              for k, g in valid_pdf.groupby(["symbol", valid_pdf["timestamp"].dt.date])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        xs = groups[(r.symbol, r.day)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = np.flatnonzero(xs == float(v)) + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir, valid_pdf):
    got = analytics.approx_heavy_symbols_daily(spark, data_dir).toPandas()
    day = valid_pdf["timestamp"].dt.date
    counts = valid_pdf.groupby([day, "symbol"]).size()
    totals = valid_pdf.groupby(day).size()
    reported = {(r.day, r.symbol): r for r in got.itertuples(index=False)}
    for (d, sym), c in counts.items():
        share = c / totals[d]
        if share >= 0.025:
            assert (d, sym) in reported
        if share < 0.015:
            assert (d, sym) not in reported
    for (d, sym), r in reported.items():
        assert r.total == totals[d]
        assert abs(r.approx_count - counts[(d, sym)]) <= 0.005 * totals[d]


def test_payload_fields_match_python_json(spark, data_dir):
    got = feed.quote_payload_fields(spark, data_dir).toPandas().set_index("field")
    msgs = M.distinct_messages(read_table(spark, data_dir, "quote_topic")).select("value").toPandas()
    seen, considered = {}, 0
    for v in msgs["value"]:
        if v is None:
            continue
        try:
            text = bytes(v).decode("utf-8")
            # Text after the closing bracket is ignored, as the job does.
            doc, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, list) or not doc or not isinstance(doc[0], dict):
            continue
        considered += 1
        for k in set(doc[0]):
            seen[k] = seen.get(k, 0) + 1
    assert set(got.index) == set(seen)
    for k, n in seen.items():
        assert got.loc[k, "messages"] == n
        assert math.isclose(got.loc[k, "share"], n / considered, rel_tol=1e-9)


def test_symbol_variants_match_python(spark, data_dir, valid_pdf):
    got = feed.symbol_variant_groups(spark, data_dir).toPandas().set_index("symbol")
    counts = valid_pdf.groupby("symbol").size()
    canon = {s: unicodedata.normalize("NFKC", s).strip().upper() for s in counts.index}
    by_canon = pd.Series(canon).value_counts()
    want = {s for s, c in canon.items() if by_canon[c] > 1}
    assert set(got.index) == want
    for s in want:
        assert got.loc[s, "canonical"] == canon[s] and got.loc[s, "messages"] == counts[s]
        assert got.loc[s, "variants"] == by_canon[canon[s]]


def test_correlation_matches_pandas(spark, data_dir, valid_pdf):
    got = analytics.return_correlation_top20(spark, data_dir).toPandas()
    counts = valid_pdf.groupby("symbol").size().reset_index(name="c")
    counts["key"] = counts["symbol"].map(lambda s: s.encode("utf-8"))
    top = counts.sort_values(["c", "key"], ascending=[False, True]).head(20)["symbol"].tolist()
    bars = (valid_pdf[valid_pdf["symbol"].isin(top)]
            .sort_values(["timestamp", "partition", "offset"], kind="mergesort")
            .assign(minute=lambda d: d["timestamp"].dt.floor("min"))
            .groupby(["symbol", "minute"])["price"].last().astype(float).unstack(0))
    full = bars.reindex(pd.date_range(bars.index.min(), bars.index.max(), freq="min"))
    rets = np.log(full / full.shift(1))
    assert len(got) == len(top) * (len(top) - 1) // 2
    for r in got.itertuples(index=False):
        both = rets[[r.symbol_a, r.symbol_b]].dropna()
        assert r.shared == len(both)
        if len(both) >= 30 and both.std().min() > 0:
            assert math.isclose(r.corr, both[r.symbol_a].corr(both[r.symbol_b]), rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert r.corr is None or (isinstance(r.corr, float) and math.isnan(r.corr))


def test_direction_model_held_out_accuracy(spark, data_dir):
    valid = M.valid_quotes(read_table(spark, data_dir, "quote_topic")).where(F.col("symbol").isNotNull())
    from tickweave.operators import models as MD
    _, scored, summary = MD.direction_model(valid)
    rows = {r["split"]: r for r in summary.collect()}
    test = scored.select("label", "prediction").toPandas()
    assert rows["test"]["rows"] == len(test) > 0
    assert math.isclose(rows["test"]["accuracy"], (test["label"] == test["prediction"]).mean(), rel_tol=1e-12)
    majority = max(test["label"].mean(), 1 - test["label"].mean())
    assert rows["test"]["accuracy"] >= majority - 0.05


def test_forecast_beats_nothing_worse_than_mean(spark, data_dir):
    out = models.spot_price_forecast(spark, data_dir).toPandas()
    held = out[out["actual"].notna()]
    assert len(held) > 0 and out["actual"].isna().sum() == 1
    err = np.sqrt(((held["forecast"] - held["actual"]) ** 2).mean())
    flat = np.sqrt(((held["actual"] - held["actual"].mean()) ** 2).mean())
    assert err <= 2 * flat


def test_clusters_cover_every_symbol(spark, data_dir):
    out = models.symbol_return_clusters(spark, data_dir).toPandas()
    assert len(out) > 0 and out["symbol"].is_unique
    enough = out["returns"] >= 5
    assert out["cluster"][enough].between(0, 5).all() and out["cluster"][~enough].isna().all()


def test_anomaly_scores_are_z_scores_of_earlier_returns(spark, data_dir):
    out = models.quote_anomaly_model(spark, data_dir).toPandas()
    assert len(out) == M.valid_quotes(read_table(spark, data_dir, "quote_topic")).count()
    rets = out.dropna(subset=["ret", "symbol"]).assign(hour=lambda d: d["timestamp"].dt.floor("h"))
    hours = out.groupby("symbol")["timestamp"].apply(lambda t: sorted(t.dt.floor("h").unique()))
    checked = 0
    for r in rets.sample(min(300, len(rets)), random_state=1).itertuples(index=False):
        recent = [h for h in hours[r.symbol] if h < r.hour][-120:]
        past = rets.loc[(rets["symbol"] == r.symbol) & rets["hour"].isin(recent), "ret"]
        if len(past) < 3:
            assert math.isnan(r.score)
        elif past.std() > 1e-6:
            assert math.isclose(r.score, abs(r.ret - past.mean()) / past.std(), rel_tol=1e-5, abs_tol=1e-7)
            checked += 1
    assert checked > 0
