"""KPIs added to the gold tables while they are running.

Each KPI has stored tables and streams of its own beside those of the gold tables.  Its first run takes in
all silver rows so far, which fills in its history; from then on it keeps up.  Values already served are
neither read nor written for it.  Readers get the gold rows with the columns of their KPIs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.operators import metrics
from tickvault.sources import schemas
from tickvault.streaming import jobs, sinks
from tickvault.streaming.current import CurrentTable, read_current

#: The gold tables: schema, day column and the job that keeps them.
GOLD = {
    "gold_30s": (schemas.GOLD_30S, "window_start", jobs.stream_window_metrics),
    "gold_daily": (schemas.GOLD_DAILY, "transaction_date", jobs.stream_daily_metrics),
}


@dataclass(frozen=True)
class Kpi:
    """Columns computed from silver rows: ``totals`` are aggregates, and ``ratios`` follow from them."""

    name: str
    columns: str
    totals: Callable[[], list[Column]]
    ratios: Callable[[], list[Column]]

    def schema(self, day: str) -> StructType:
        kind = "timestamp" if day == "window_start" else "date"
        return StructType.fromDDL(f"{day} {kind}, symbol string, {self.columns}")

    def compute(self, silver: DataFrame, day: str) -> DataFrame:
        when = metrics.window_start().alias(day) if day == "window_start" else F.col(day)
        return silver.groupBy(when, "symbol").agg(*self.totals()).select("*", *self.ratios())


def _orders(side: str) -> Column:
    return F.sum(F.when(F.col("side") == side, F.col("total_orders").cast("long"))).alias(f"{side}_orders")


#: The balance of resting orders, by number instead of notional.
ORDER_BALANCE = Kpi(
    "order_balance",
    "buy_orders long, sell_orders long, buy_order_percent double",
    lambda: [_orders("buy"), _orders("sell")],
    lambda: [(F.try_divide(F.col("buy_orders").cast("double"), F.col("buy_orders") + F.col("sell_orders")) * 100).alias("buy_order_percent")],
)


def run(spark: SparkSession, silver: str, root: str, kpis: Sequence[Kpi] = ()) -> None:
    """Take new rows of the silver table into both gold tables under ``root`` and into their KPIs."""
    sinks.prefer_rocksdb_state(spark)
    for table, (_, day, keep) in GOLD.items():
        rows = lambda: jobs.stream_table(spark, silver, schemas.SILVER_ORDERBOOK)
        keep(rows(), f"{root}/{table}", f"{root}/_checkpoints/{table}")
        for kpi in kpis:
            name = f"{table}_{kpi.name}"
            current = CurrentTable(f"{root}/{name}", kpi.schema(day), [day, "symbol"], day=day)
            sinks.run_until_caught_up(sinks.foreach_batch(kpi.compute(rows(), day), current, f"{root}/_checkpoints/{name}"))


def read(spark: SparkSession, root: str, table: str, kpis: Sequence[Kpi] = ()) -> DataFrame:
    """A gold table, ``gold_30s`` or ``gold_daily``, extended by KPIs."""
    schema, day, _ = GOLD[table]
    found = read_current(spark, f"{root}/{table}", schema)
    for kpi in kpis:
        more = read_current(spark, f"{root}/{table}_{kpi.name}", kpi.schema(day)).alias("kpi")
        same = [F.col(f"gold.{c}").eqNullSafe(F.col(f"kpi.{c}")) for c in (day, "symbol")]
        added = [f"kpi.{c}" for c in kpi.schema(day).fieldNames()[2:]]
        found = found.alias("gold").join(more, same, "left").select("gold.*", *added)
    return found
