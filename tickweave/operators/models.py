"""Learned models over quote and spot series, trained with Spark ML.

Feature tables are built with DataFrame operations whose windows are bounded
by time (a symbol-day of minute bars, a symbol's days), and training runs on
Spark ML estimators, so no step pulls the series through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from ..functions.timeparts import floor_to, utc_day
from ..session import work_root
from . import windows as W


def daily_closes(valid: DataFrame) -> DataFrame:
    """Last valid price per symbol and UTC day."""
    return W.symbol_daily_bars(valid).select("symbol", "day", "close")


def daily_log_returns(valid: DataFrame) -> DataFrame:
    """Log return of each symbol's daily close against its previous trading day.

    The window per symbol spans its trading days only.
    """
    closes = daily_closes(valid)
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("close").over(w)
    return (closes.select("symbol", "day", F.ln(F.try_divide(F.col("close").cast("double"), prev.cast("double"))).alias("r"))
            .where(F.col("r").isNotNull()))


def return_clusters(valid: DataFrame, k: int = 6, min_days: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of symbols by their standardized daily return profile.

    Each symbol's feature vector holds its log return on every day of the
    period (0 where it has none). Symbols with fewer than ``min_days`` returns
    get a null cluster. The day list is one entry per calendar day.
    """
    work_root(valid.sparkSession)
    # Landed once: the day list, the counts and the pivot all read it.
    rets = daily_log_returns(valid).checkpoint()
    counts = rets.groupBy("symbol").agg(F.count(F.lit(1)).alias("returns"),
                                        F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("volatility"))
    eligible = counts.where(F.col("returns") >= min_days)
    days = [r[0] for r in rets.select("day").distinct().orderBy("day").collect()]
    wide = (rets.join(eligible.select("symbol"), "symbol", "left_semi")
            .groupBy("symbol").pivot("day", days).agg(F.first("r")).na.fill(0.0))
    cols = [c for c in wide.columns if c != "symbol"]
    named = valid.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    every = (named.join(counts, "symbol", "left")
             .select("symbol", F.coalesce("returns", F.lit(0)).alias("returns"), "mean_return", "volatility"))
    result = ["symbol", "cluster", "returns", "mean_return", "volatility"]
    if not cols or eligible.limit(2).count() < 2:  # nothing to tell apart
        one = F.when(F.col("returns") >= min_days, 0).cast("int")
        return every.withColumn("cluster", one).select(*result)
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(wide)
    scaled = (StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
              .fit(vec).transform(vec).select("symbol", "features").checkpoint())
    n = scaled.count()
    model = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("symbol", F.col("cluster").cast("int"))
    return every.join(assigned, "symbol", "left").select(*result)


def minute_features(valid: DataFrame, lags: int = 5) -> DataFrame:
    """Per symbol-minute: the last ``lags`` one-minute log returns and the next-minute direction.

    Bars come from ``symbol_minute_bars``; lags and the label stay within a
    symbol's UTC day, so each window holds at most 1,440 bars. Minutes that no bar
    follows at once have no label and are left out.
    """
    bars = W.symbol_minute_bars(valid.where(F.col("symbol").isNotNull())).withColumn("day", utc_day("minute"))
    w = Window.partitionBy("symbol", "day").orderBy("minute")
    close = F.col("close").cast("double")
    staged = bars.select("symbol", "day", "minute", close.alias("c"),
                         F.when(F.lead("minute").over(w) == F.col("minute") + F.expr("INTERVAL 1 MINUTE"),
                                F.lead(close).over(w)).alias("next_c"),
                         *[F.lag(close, i).over(w).alias(f"c_{i}") for i in range(1, lags + 1)])
    feats = [F.ln(F.try_divide(F.col("c") if i == 1 else F.col(f"c_{i - 1}"), F.col(f"c_{i}"))).alias(f"r_{i}")
             for i in range(1, lags + 1)]
    out = staged.select("symbol", "day", "minute", *feats,
                        F.when(F.col("next_c").isNotNull(), (F.col("next_c") > F.col("c")).cast("double")).alias("label"))
    return out.na.drop()


def direction_model(valid: DataFrame, lags: int = 5, test_share: float = 0.2):
    """Logistic regression of next-minute direction on recent minute returns.

    The last ``test_share`` of days is held out. Returns (model, scored test
    rows, summary rows per split with rows, accuracy, AUC and positive rate).
    A feed too short to learn from has no model or scored rows, and null scores.
    """
    work_root(valid.sparkSession)
    # Landed once: every training and evaluation pass reads it.
    feats = minute_features(valid, lags).checkpoint()
    days = sorted(r[0] for r in feats.select("day").distinct().collect())
    cut = days[max(1, int(len(days) * (1 - test_share))) - 1] if len(days) > 1 else None
    train = feats.where(F.col("day") <= cut) if cut else feats
    test = feats.where(F.col("day") > cut) if cut else feats.limit(0)
    if train.isEmpty():
        return None, None, valid.sparkSession.createDataFrame(
            [("train", 0, None, None, None), ("test", 0, None, None, None)],
            "split string, rows long, accuracy double, auc double, positive_rate double")
    assembler = VectorAssembler(inputCols=[f"r_{i}" for i in range(1, lags + 1)], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(assembler.transform(train))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")

    def summary(split: str, df: DataFrame) -> DataFrame:
        scored = model.transform(assembler.transform(df))
        has_rows = scored.limit(1).count() > 0
        auc = evaluator.evaluate(scored) if has_rows and scored.select("label").distinct().count() > 1 else None
        return scored.agg(F.count(F.lit(1)).alias("rows"),
                          F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                          F.avg("label").alias("positive_rate")).select(
            F.lit(split).alias("split"), "rows", "accuracy", F.lit(auc).cast("double").alias("auc"), "positive_rate")

    scored_test = model.transform(assembler.transform(test))
    return model, scored_test, summary("train", train).unionByName(summary("test", test))


def anomaly_scores(changes: DataFrame, hours: int = 120, threshold: float = 6.0) -> DataFrame:
    """Score quotes by how far their return lies from the symbol's recent returns.

    The model per symbol and hour is the mean and standard deviation of its returns in
    the last ``hours`` hours with quotes before that hour; the score is the absolute
    z-score. Every quote gets a row. The score is null without a return, such as for a
    symbol's first quote, or with fewer than three returns to learn from.
    """
    rows = changes.withColumn("_hour", floor_to("timestamp", 3600))
    # The rows of a symbol's quoted hours at most, whatever the number of quotes.
    spans = rows.where(F.col("symbol").isNotNull()).groupBy("symbol", "_hour").agg(
        F.count("ret").alias("n"), F.sum("ret").alias("s"), F.sum(F.col("ret") * F.col("ret")).alias("q"))
    past = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(-hours, -1)
    stats = spans.select("symbol", "_hour", *[F.sum(c).over(past).alias(f"_{c}") for c in ("n", "s", "q")])
    mean = F.try_divide("_s", "_n")
    spread = F.sqrt(F.try_divide(F.greatest(F.col("_q") - F.col("_s") * mean, F.lit(0.0)), F.col("_n") - 1))
    score = F.when(F.col("_n") >= 3, F.try_divide(F.abs(F.col("ret") - mean), spread))
    return (rows.join(stats, ["symbol", "_hour"], "left")
            .select("topic", "partition", "offset", "symbol", "timestamp", "price", "ret", score.alias("score"))
            .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False))))


def hourly_means(spots: DataFrame) -> DataFrame:
    """Mean spot amount per UTC hour."""
    return (spots.groupBy(floor_to("timestamp", 3600).alias("hour"))
            .agg((F.sum("amount") / F.count(F.lit(1))).cast("double").alias("mean")))


def hourly_forecast(spots: DataFrame, lags: int = 3, test_share: float = 0.2) -> DataFrame:
    """Linear autoregression of the next hour's mean on the previous ``lags`` hourly means.

    An hour without a price keeps the mean before it. The last ``test_share`` of hours is
    held out; rows give the forecast and, for comparison, the persistence forecast (last
    hour's mean). The final row forecasts the hour after the last observed one. With too
    few hours to learn from, the forecast is the last hour's mean.
    """
    work_root(spots.sparkSession)
    hour = F.expr("INTERVAL 1 HOUR")
    means = hourly_means(spots)
    every = means.agg(F.explode(F.sequence(F.min("hour"), F.max("hour") + hour, hour)).alias("hour"))
    # One row an hour, whatever the number of prices: a series of years fits one task.
    order = Window.orderBy("hour")
    table = every.join(means, "hour", "left").withColumn("known", F.last("mean", ignorenulls=True).over(order))
    names = [f"lag_{k}" for k in range(1, lags + 1)]
    table = table.select("hour", "mean", F.lead("hour").over(order).isNull().alias("next"),
                         *[F.lag("known", k).over(order).alias(name) for k, name in enumerate(names, 1)]).checkpoint()
    known = table.where(F.col("mean").isNotNull()).na.drop(subset=names)
    hours = sorted(r[0] for r in known.select("hour").collect())
    cut = hours[max(1, int(len(hours) * (1 - test_share))) - 1] if hours else None
    train = known.where(F.col("hour") <= F.lit(cut))
    held = table.where((F.col("mean").isNotNull() & (F.col("hour") > F.lit(cut))) | F.col("next"))
    if len(hours) > 2 * lags:
        assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="skip")
        model = LinearRegression(featuresCol="features", labelCol="mean", regParam=0.0).fit(assembler.transform(train))
        held = model.transform(assembler.transform(held))
    else:
        held = held.withColumn("prediction", F.col("lag_1"))
    return held.select("hour", F.col("mean").alias("actual"), F.col("prediction").alias("forecast"),
                       F.col("lag_1").alias("persistence"))
