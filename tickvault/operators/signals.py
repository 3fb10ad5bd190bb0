"""What quotes, walls and intent say about the market: trades against the book that
stood at the time, the fate of whale walls, and price moves after each level of intent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import UNIVERSE, WHALE_THRESHOLD, all_pass, warn_rules
from tickvault.operators import sequences, snapshots

#: How long after its window a signal is judged.
HORIZON = "5 minutes"


def sound_books(book: DataFrame) -> DataFrame:
    """Best bid, ask and mid of every two-sided snapshot, without levels outside the usual
    price range of their product: one misplaced price would move the mid."""
    levels = snapshots.snapshot_rows(book).where(all_pass(warn_rules()))
    return snapshots.top_of_book(levels).where("mid is not null").select("symbol", "book_time", "best_bid", "best_ask", "mid")


def _bps(value: Column, base: Column) -> Column:
    """``value − base`` in basis points of ``base``."""
    gap = decimals.difference(value, base, decimals.MID)
    return gap.cast("double") / base.cast("double") * 10000


def trades_against_book(tape: DataFrame, books: DataFrame, symbols: Sequence[str] = UNIVERSE) -> DataFrame:
    """Every trade with the latest book up to its time, who drove it and its distance from the mid."""
    trades = tape.where(F.col("symbol").isin(*symbols) & F.col("time").isNotNull() & F.col("price").isNotNull())
    found = sequences.as_of(trades.select("symbol", "trade_id", "time", "price", "size"), books, "time", "book_time")
    price, mid = F.col("price"), F.col("point.mid")
    driver = F.when(price > mid, "buyer").when(price < mid, "seller")
    return found.select(
        "symbol", "trade_id", "time", "price", "size", "point.book_time", "point.best_bid", "point.best_ask",
        driver.alias("driven_by"), _bps(price, mid).alias("distance_bps"),
    )


def intent_backtest(gold: DataFrame, books: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """How the mid moved after each tenth of buy intent, per product.

    A signal enters at the last mid before its window ends and leaves at the first one at
    least ``horizon`` later.  Signals without either are left out."""
    books = books.select("symbol", "book_time", "mid")
    signals = gold.where("buy_intent_percent is not null").select(
        "symbol", "buy_intent_percent", "window_end", (F.col("window_end") + F.expr(f"interval {horizon}")).alias("due"))
    entered = sequences.as_of(signals, books, "window_end", "book_time", at_same_time=False)
    entered = entered.where("point is not null").withColumn("entry", F.col("point.mid")).drop("point")
    left = sequences.as_of(entered, books, "due", "book_time", forward=True).where("point is not null")
    out = F.col("point.mid")
    bucket = F.least(F.floor(F.col("buy_intent_percent") / 10), F.lit(9)).cast("int")
    return left.groupBy("symbol", bucket.alias("intent_bucket")).agg(
        F.count("*").alias("signals"),
        F.avg(_bps(out, F.col("entry"))).alias("mean_return_bps"),
        F.avg((out > F.col("entry")).cast("double")).alias("rising_share"),
    )


def wall_outcomes(snaps: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Every unbroken run of a whale wall over its product's snapshots, and how it ended.

    The same side of the next snapshot decides.  ``open``: there is none yet.  ``shrunk``: the
    price is still quoted.  ``broken``: only worse prices are left, so the market went through.
    ``unseen``: the side is empty or shows better prices only.  ``pulled``: prices on both
    sides of the wall's are quoted, but not its own."""
    sides = snaps.groupBy("symbol", "book_time", "side").agg(
        F.collect_set("price").alias("prices"),
        F.collect_set(F.when(F.col("notional_value") > decimals.dec(threshold), F.col("price"))).alias("walls"),
    )
    times = snaps.select("symbol", "book_time").distinct()
    following = sequences.with_previous(times, ["symbol"], "book_time", [], F.to_date("book_time"), forward=True)
    walls = sides.join(following, ["symbol", "book_time"])
    walls = walls.select("symbol", "side", F.explode("walls").alias("price"), "book_time", "next_book_time")

    wall = Window.partitionBy("symbol", "side", "price").orderBy("book_time")
    goes_on = F.lag("next_book_time").over(wall) == F.col("book_time")
    walls = walls.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = walls.withColumn("_run", F.sum("_starts").over(wall)).groupBy("symbol", "side", "price", "_run").agg(
        F.min("book_time").alias("first_seen"),
        F.max("book_time").alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.max_by("next_book_time", "book_time").alias("_next"),
    )
    after = sides.select("symbol", "side", F.col("book_time").alias("_next"), "prices")
    price, low, high = F.col("price"), F.array_min("prices"), F.array_max("prices")
    buy = F.col("side") == "buy"
    outcome = (
        F.when(F.col("_next").isNull(), "open")
        .when(F.array_contains("prices", price), "shrunk")
        .when(F.col("prices").isNull(), "unseen")
        .when(F.when(buy, high < price).otherwise(low > price), "broken")
        .when(F.when(buy, low > price).otherwise(high < price), "unseen")
        .otherwise("pulled")
    )
    return runs.join(after, ["symbol", "side", "_next"], "left").select(
        "symbol", "side", "price", "first_seen", "last_seen", "snapshots", outcome.alias("outcome"))


def reconcile(silver: DataFrame, daily: DataFrame, windows: DataFrame) -> DataFrame:
    """Why a day's total differs between the daily table, which goes by fetch date, and the
    30-second table, which goes by exchange time.

    Always ``daily − windows = untimed + fetched_only − timed_only``."""
    fetched, timed, notional = F.col("transaction_date"), F.to_date("book_time"), F.col("notional_value")
    days = silver.groupBy("symbol", fetched.alias("fetched"), timed.alias("timed")).agg(F.sum(notional).alias("n"))
    zero = F.lit(0).cast(decimals.NOTIONAL)
    n = F.col("n").cast(decimals.NOTIONAL)
    same = F.col("fetched").eqNullSafe(F.col("timed"))

    def part(day: str, untimed: Column, fetched_only: Column, timed_only: Column) -> Column:
        return F.struct(F.col(day).alias("day"), untimed.alias("u"), fetched_only.alias("f"), timed_only.alias("t"))

    when = lambda condition: F.when(condition, n).otherwise(zero)
    no_time = F.col("timed").isNull()
    parts = days.select("symbol", F.inline(F.array(
        part("fetched", when(no_time), when(~no_time & ~same), zero),
        part("timed", zero, zero, when(~same)),
    ))).where("day is not null").groupBy("day", "symbol").agg(*(F.sum(c).cast(decimals.NOTIONAL).alias(c) for c in "uft"))

    total = F.expr(" + ".join(f"coalesce(try_cast(total_{s}_notional as decimal(37,13)), 0BD)" for s in ("buy", "sell")))
    by_day = lambda table, day, name: table.groupBy(day.alias("day"), "symbol").agg(F.sum(total).cast(decimals.NOTIONAL).alias(name))
    found = parts.join(by_day(daily, fetched, "d"), ["day", "symbol"], "left")
    found = found.join(by_day(windows, F.to_date("window_start"), "w"), ["day", "symbol"], "left")
    return found.select(
        "day", "symbol", F.coalesce("d", zero).alias("daily_notional"), F.coalesce("w", zero).alias("windows_notional"),
        F.col("u").alias("untimed_notional"), F.col("f").alias("fetched_only_notional"), F.col("t").alias("timed_only_notional"),
    )
