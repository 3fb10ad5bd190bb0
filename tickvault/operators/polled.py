"""Measures of whole books that don't depend on how often a product was polled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.operators import books, sequences

#: A book older than this no longer shows the market: polling had stopped.
LONGEST = dt.timedelta(minutes=10)
MOVE_WIDTH = dt.timedelta(seconds=30)


def _resting(side: str) -> Column:
    """Notional of all levels of one side, 0 for an empty one."""
    add = lambda total, level: (total + decimals.notional(level["price"], level["size"])).cast(decimals.NOTIONAL)
    return F.aggregate(books.entries(side), F.lit(0).cast(decimals.NOTIONAL), add).cast("double")


def hourly_depth(found: DataFrame, longest: dt.timedelta = LONGEST) -> DataFrame:
    """Mean resting notional and buy intent per product and hour, each of the ``books`` weighted by how long it stood.

    A book stands until the next one.  One whose successor comes later than ``longest``, or never, doesn't count."""
    rows = found.select("symbol", "book_time", _resting("bids").alias("_buy"), _resting("asks").alias("_sell"))
    rows = sequences.with_previous(rows, ["symbol"], "book_time", [], F.to_date("book_time"), forward=True)
    rows = rows.where(F.col("next_book_time") - F.col("book_time") <= F.lit(longest))
    hour, step = lambda time: F.date_trunc("hour", time), F.lit(dt.timedelta(hours=1))
    rows = rows.withColumn("hour_start", F.explode(F.sequence(hour("book_time"), hour("next_book_time"), step)))
    begin, end = F.greatest("book_time", "hour_start"), F.least("next_book_time", F.col("hour_start") + step)
    rows = rows.withColumn("_stood", F.unix_micros(end) - F.unix_micros(begin)).where("_stood > 0")
    total = F.sum("_stood")
    hours = rows.groupBy("symbol", "hour_start").agg(
        (total / 1_000_000).alias("covered_seconds"),
        *((F.sum(F.col(f"_{side}") * F.col("_stood")) / total).alias(f"avg_{side}_notional") for side in ("buy", "sell")))
    buy, sell = F.col("avg_buy_notional"), F.col("avg_sell_notional")
    return hours.withColumn("buy_intent_percent", F.when((buy > 0) & (sell > 0), buy / (buy + sell) * 100))


def moves(found: DataFrame, width: dt.timedelta = MOVE_WIDTH) -> DataFrame:
    """``symbol``, ``window`` (its number since 1970) and ``move``: the logarithmic change of the last mid
    price of a window against that of the window just before.  Nothing is filled in for windows without one."""
    micros = width // dt.timedelta(microseconds=1)
    best = lambda side, pick: pick(F.transform(books.entries(side), lambda level: level["price"]))
    mid = decimals.midpoint(best("bids", F.array_max), best("asks", F.array_min))
    rows = found.select("symbol", "book_time", F.floor(F.unix_micros("book_time") / micros).alias("window"), mid.alias("_mid"))
    last = rows.where("_mid is not null").groupBy("symbol", "window").agg(F.max_by("_mid", "book_time").cast("double").alias("_mid"))
    day = F.floor(F.col("window") * micros / (dt.timedelta(days=1) // dt.timedelta(microseconds=1)))
    last = sequences.with_previous(last, ["symbol"], "window", ["_mid"], day)
    return last.where("prev_window = window - 1").select("symbol", "window", F.log(F.col("_mid") / F.col("prev__mid")).alias("move"))


def lead_lag(moved: DataFrame, longest: int = 10) -> DataFrame:
    """Correlation of each product's ``moves`` with those of every other one up to ``longest`` windows earlier.

    Products meet only in windows in which both moved, so the work grows with the length of the series.
    It is null for fewer than three pairs and where one side's moves are all equal."""
    lag = F.explode(F.sequence(F.lit(0), F.lit(longest)))
    leaders = moved.select(F.col("symbol").alias("leader"), "window", F.col("move").alias("_led"), lag.alias("lag"))
    leaders = leaders.withColumn("window", F.col("window") + F.col("lag"))
    pairs = leaders.join(moved.withColumnRenamed("symbol", "follower"), "window").where("leader <> follower")
    varied = (F.min("_led") < F.max("_led")) & (F.min("move") < F.max("move"))
    together = F.try_divide(F.covar_pop("_led", "move"), F.stddev_pop("_led") * F.stddev_pop("move"))
    return pairs.groupBy("leader", "follower", "lag").agg(
        F.count("*").alias("pairs"), F.when((F.count("*") >= 3) & varied, together).alias("correlation"))
