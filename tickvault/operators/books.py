"""Whole order books from frequent polls, and the history of their levels.

Most levels stand unchanged through many polls.  The history therefore keeps a level once for each
unbroken run of books that show it with the same size and orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickvault.functions import decimals
from tickvault.functions.rules import WHALE_THRESHOLD
from tickvault.operators import sequences

LEVEL = ["symbol", "side", "price"]


def books(polls: DataFrame) -> DataFrame:
    """``symbol``, ``book_time``, ``poll_id``, ``bids`` and ``asks``: one row per product and
    exchange time, from the poll with the smallest id.  Polls without a time are left out.

    Polls of one book are brought together before they are aggregated: few repeat one, so that
    aggregating what a task reads would only sort it all in memory."""
    rows = polls.where(F.col("book_time").isNotNull()).repartition("symbol", "book_time").groupBy("symbol", "book_time")
    first = rows.agg(F.min("poll_id").alias("poll_id"), F.min_by(F.struct("bids", "asks"), "poll_id").alias("_sides"))
    return first.select("symbol", "book_time", "poll_id", "_sides.*")


def entries(side: str) -> Column:
    """The entries of a side (``bids`` or ``asks``) that have a price and a size above 0."""
    return F.filter(F.coalesce(side, F.array()), lambda e: (e["price"] > 0) & (e["size"] > 0))


def levels(found: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The levels of ``books``: ``symbol``, ``book_time``, ``side``, ``price``, ``size`` and ``total_orders``.

    Entries need a price and a size above 0, and those of one price form one level.  ``total_orders``
    is null if it is for one of them.  With ``keep_empty`` a side without levels has one row of nulls."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), entries(column).alias("entries")) for side, column in (("buy", "bids"), ("sell", "asks"))))
    rows = found.select("symbol", "book_time", F.inline(sides))
    explode = F.inline_outer if keep_empty else F.inline
    rows = rows.select("symbol", "book_time", "side", explode("entries"))
    orders = F.when(F.count("total_orders") == F.count("*"), F.sum(F.col("total_orders").cast("long")))
    return rows.groupBy("symbol", "book_time", "side", "price").agg(
        F.sum("size").cast(decimals.SIZE_SUM).alias("size"), orders.alias("total_orders"))


def merged(pieces: DataFrame, times: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Join pieces of a level's history that follow each other without a change.

    A piece says from which book (``first_seen``) to which (``last_seen``) a level stood unchanged.
    ``times`` has the ``next_time`` of every ``book_time``; ``within`` are further columns that pieces
    to be joined share.  The result has the ``next_time`` after each piece as well."""
    after = times.select("symbol", *within, F.col("book_time").alias("last_seen"), "next_time")
    rows = pieces.join(after, ["symbol", *within, "last_seen"])
    order = Window.partitionBy(*within, *LEVEL).orderBy("first_seen")
    before = F.lag(F.struct("next_time", "size", "total_orders")).over(order)
    same = (before["next_time"] == F.col("first_seen")) & (before["size"] == F.col("size")) & before["total_orders"].eqNullSafe(F.col("total_orders"))
    rows = rows.withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(order))
    return rows.groupBy(*within, *LEVEL, "_run").agg(
        F.first("size").alias("size"),
        F.first("total_orders").alias("total_orders"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("next_time", "first_seen").alias("next_time"),
    ).drop("_run")


def history(pieces: DataFrame, times: DataFrame) -> DataFrame:
    """One row per unbroken run of a level, from ``valid_from`` up to, not including, ``valid_to``;
    that is null for levels of a product's last book.  ``times`` has each ``symbol`` and ``book_time``."""
    day = F.to_date("book_time")
    times = sequences.with_previous(times.select("symbol", "book_time"), ["symbol"], "book_time", [], day, forward=True)
    found = merged(pieces, times.withColumnRenamed("next_book_time", "next_time"))
    return found.select(*LEVEL, "size", "total_orders", F.col("first_seen").alias("valid_from"), F.col("next_time").alias("valid_to"))


def wall_events(runs: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """What happened to whale walls between consecutive books, from the level ``history``.

    ``appeared``: a wall where the book before had none.  ``shrunk``: less size than the wall there
    before.  ``vanished``: the wall's price is no longer quoted.  The event has the time of the book
    that shows it, and the notional then and before, 0 where the price isn't quoted."""
    rows = runs.withColumn("notional", decimals.notional())
    order = Window.partitionBy(*LEVEL).orderBy("valid_from")
    step = F.struct("size", "notional", F.col("valid_to").alias("at"))
    rows = rows.withColumn("_before", F.lag(step).over(order)).withColumn("_next", F.lead("valid_from").over(order))
    wall = lambda notional: notional > decimals.dec(threshold)
    before = F.when(F.col("_before.at") == F.col("valid_from"), F.col("_before"))
    zero = F.lit(0).cast(decimals.NOTIONAL)
    was = F.coalesce(before["notional"], zero)
    event = F.when(wall(F.col("notional")) & ~wall(was), "appeared").when(wall(was) & (F.col("size") < before["size"]), "shrunk")
    changed = F.struct(F.col("valid_from").alias("book_time"), event.alias("event"), F.col("notional").alias("notional"), was.alias("previous_notional"))
    gone = wall(F.col("notional")) & F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next"))
    vanished = F.struct(
        F.col("valid_to").alias("book_time"), F.when(gone, "vanished").alias("event"), zero.alias("notional"), F.col("notional").alias("previous_notional"))
    found = rows.select("symbol", "side", "price", F.inline(F.array(changed, vanished))).where("event is not null")
    return found.select("symbol", "book_time", "side", "price", "event", "notional", "previous_notional")


#: Order values in quote currency.
AMOUNTS = (10_000, 100_000, 1_000_000)


def _orders(side: str, highest_first: bool, amounts: Sequence[int]) -> Column:
    """Walk through one side (``bids`` or ``asks``) from its best price on, for an order of each amount.

    ``best`` is the best price and ``reached`` the notional of all levels.  ``orders`` has, per ``amount``, the
    ``quantity`` that the order takes and the ``worst_price`` that it takes from."""
    exact, value = DecimalType(37, 13), lambda amount: decimals.dec(amount).cast("decimal(20,0)")
    # No order needs more than this, so a total can't outgrow its type.
    enough = value(max(amounts) + 1)

    def notional(level: Column) -> Column:
        return F.when(level["price"].isNotNull(), F.least(decimals.notional(level["price"], level["size"]), enough)).otherwise(0).cast(exact)

    def take(walk: Column, amount: int, order: Column) -> Column:
        taken = walk["price"].isNotNull() & (walk["reached"] < value(amount))
        left = (value(amount) - walk["reached"]).cast("double")
        part = walk["reached"] + notional(walk) > value(amount)
        quantity = F.when(part, left / walk["price"].cast("double")).otherwise(walk["size"].cast("double"))
        return F.struct(
            F.lit(amount).cast("long").alias("amount"),
            F.when(taken, order["quantity"] + quantity).otherwise(order["quantity"]).alias("quantity"),
            F.when(taken, walk["price"]).otherwise(order["worst_price"]).alias("worst_price"),
        )

    def passed(walk: Column) -> list[Column]:
        """The walk so far after its present level, which is complete."""
        orders = F.array(*(take(walk, amount, walk["orders"][i]) for i, amount in enumerate(amounts)))
        return [F.coalesce(walk["best"], walk["price"]).alias("best"), (walk["reached"] + notional(walk)).cast(exact).alias("reached"), orders.alias("orders")]

    def step(walk: Column, entry: Column) -> Column:
        size = (walk["size"] + entry["size"]).cast(decimals.SIZE_SUM).alias("size")
        same = F.struct(walk["price"].alias("price"), size, *(walk[c].alias(c) for c in ("best", "reached", "orders")))
        following = F.struct(entry["price"].alias("price"), entry["size"].cast(decimals.SIZE_SUM).alias("size"), *passed(walk))
        return F.when(walk["price"] == entry["price"], same).otherwise(following)

    nothing = F.lit(None).cast(decimals.AMOUNT)
    orders = [F.struct(F.lit(a).cast("long").alias("amount"), F.lit(0.0).alias("quantity"), nothing.alias("worst_price")) for a in amounts]
    start = F.struct(
        nothing.alias("price"), F.lit(None).cast(decimals.SIZE_SUM).alias("size"), nothing.alias("best"),
        F.lit(0).cast(exact).alias("reached"), F.array(*orders).alias("orders"))
    ordered = F.array_sort(F.transform(entries(side), lambda e: F.struct(e["price"].alias("price"), e["size"].alias("size"))))
    return F.aggregate(F.reverse(ordered) if highest_first else ordered, start, step, lambda walk: F.struct(*passed(walk)))


def market_order_cost(found: DataFrame, amounts: Sequence[int] = AMOUNTS) -> DataFrame:
    """What a market order of each amount would pay in each book.

    It takes levels of the other side from the best price on, the last one in part.  Each book gives a
    row for both order sides and every amount; an order that finds nothing has no price.  A book is
    walked through within its row, so that its levels are never sorted or held together with those of others."""
    walks = (("sell", _orders("bids", True, amounts)), ("buy", _orders("asks", False, amounts)))
    sides = F.array(*(F.struct(F.lit(side).alias("order_side"), walk.alias("walk")) for side, walk in walks))
    rows = found.select("symbol", "book_time", F.inline(sides))
    rows = rows.select("symbol", "book_time", "order_side", "walk.best", "walk.reached", F.inline("walk.orders"))
    best, filled = F.col("best").cast("double"), F.least("reached", F.col("amount").cast("decimal(20,0)")).cast("double")
    average = F.when(F.col("worst_price") == F.col("best"), best).otherwise(F.try_divide(filled, F.col("quantity")))
    rows = rows.withColumns({"filled_notional": filled, "average_price": average})
    return rows.select(
        "symbol", "book_time", "order_side", "amount", (F.col("reached") >= F.col("amount")).alias("complete"),
        "filled_notional", "average_price", "worst_price", (F.abs(F.col("average_price") - best) / best * 10_000).alias("slippage_bps"),
    )
