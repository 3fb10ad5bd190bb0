"""A direction model for the 30-second series: does the next window's mid rise?

Features come from the 30-second metrics (buy intent, whale counts per side,
VWAP gap in basis points); the label compares the mid price of the product's
next populated 30-second window with the current one, where a window's mid is
the mid of its last snapshot.  Training uses Spark ML's logistic regression
(distributed gradient aggregation) on the earlier part of the timeline and
holds out the later part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import sequences

FEATURES = ["buy_intent_percent", "buy_whale_orders", "sell_whale_orders", "gap_bps"]

# Share of the timeline (by window start) used for training; the rest is held out.
TRAIN_FRACTION = 0.7


def window_mids(tob: DataFrame, width_seconds: int = 30) -> DataFrame:
    """Mid of the last snapshot with a mid in each window and product."""
    step = width_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("book_time") / step) * step)
    return (
        tob.where(F.col("mid").isNotNull())
        .groupBy(start.alias("window_start"), "symbol")
        .agg(F.max_by("mid", "book_time").alias("mid"))
    )


def labelled_windows(gold: DataFrame, mids: DataFrame) -> DataFrame:
    """Features per window with ``label`` = 1 when the product's next window with a
    mid has a higher mid, 0 when not, null when there is none."""
    gap = F.try_divide(
        (F.col("vwap_sell") - F.col("vwap_buy")).cast("double"),
        ((F.col("vwap_buy") + F.col("vwap_sell")).cast("double") / 2),
    ) * 10000
    features = gold.select(
        "window_start",
        "symbol",
        F.col("buy_intent_percent").cast("double").alias("buy_intent_percent"),
        F.col("buy_whale_orders").cast("double").alias("buy_whale_orders"),
        F.col("sell_whale_orders").cast("double").alias("sell_whale_orders"),
        gap.alias("gap_bps"),
    )
    linked = sequences.with_previous(mids, ["symbol"], "window_start", ["mid"], F.to_date("window_start"),
                                     forward=True).drop("next_window_start")
    joined = features.join(linked, ["window_start", "symbol"], "left")
    return joined.withColumn(
        "label",
        F.when(F.col("mid").isNotNull() & F.col("next_mid").isNotNull(),
               (F.col("next_mid") > F.col("mid")).cast("double")),
    )


@dataclass
class DirectionModel:
    model: PipelineModel
    split_at: object
    test_accuracy: float | None
    test_rows: int


def _complete(df: DataFrame) -> DataFrame:
    cond = F.col("label").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def split_point(labelled: DataFrame, fraction: float = TRAIN_FRACTION):
    """The window start below which rows train (an approximate time quantile)."""
    micros = labelled.select(F.unix_micros("window_start").alias("t")).agg(
        F.percentile_approx("t", fraction, 10000).alias("cut")
    ).first()["cut"]
    return micros


def fit(labelled: DataFrame, fraction: float = TRAIN_FRACTION) -> DirectionModel:
    """Train on the earlier part of the timeline, report accuracy on the rest."""
    rows = _complete(labelled).withColumn("_t", F.unix_micros("window_start"))
    cut = split_point(rows, fraction)
    train = rows.where(F.col("_t") < cut)
    test = rows.where(F.col("_t") >= cut)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
    ).first()
    return DirectionModel(model, cut, stats["acc"], stats["n"])


def score(labelled: DataFrame, fitted: DirectionModel) -> DataFrame:
    """Probability that each window's next mid rises, with the split it fell in."""
    rows = labelled
    for c in FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    scored = fitted.model.transform(rows)
    return scored.select(
        "window_start",
        "symbol",
        *FEATURES,
        "mid",
        "next_mid",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("rise_probability"),
        F.col("prediction").cast("int").alias("predicted_rise"),
        F.when(F.unix_micros("window_start") < F.lit(fitted.split_at), F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("split"),
    )
