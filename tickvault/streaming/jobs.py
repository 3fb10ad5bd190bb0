"""Continuous jobs: the batch operators applied to landed files read as streams.

Every job takes the folder it reads, the table it maintains and a checkpoint
folder, processes what is available and returns; running it again resumes
where the checkpoint left off, so a stop and restart neither loses nor repeats
input.  ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import decimals
from tickvault.functions.rules import WHALE_THRESHOLD
from tickvault.operators import decode, metrics, quality
from tickvault.operators import ticker as ticker_ops
from tickvault.sources import schemas, tables
from tickvault.streaming import sinks
from tickvault.streaming.current import CurrentTable, read_current

LANDING_PARTITIONS = ["transaction_date", "symbol"]
#: Trade ids that lie in one part of the stored tape.
TRADES_PER_PART = 1_000_000


def stream_book(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed book levels under ``path`` as a stream with the declared schema."""
    return sinks.read_stream(spark, path, schemas.BOOK_LEVELS, max_files_per_trigger)


def stream_ticker(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ticker rows under ``path`` as a stream with the declared schema."""
    return sinks.read_stream(spark, path, schemas.TICKER_QUOTES, max_files_per_trigger)


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any stored table (for example silver) read as a stream of its new files."""
    return sinks.read_stream(spark, path, schema, max_files_per_trigger)


def stream_window_metrics(silver_stream: DataFrame, table: str, checkpoint: str,
                          watermark: dt.timedelta | None = None) -> None:
    """Maintain 30-second metrics from a stream of cleaned levels.  Without a
    watermark, late rows update old windows (update mode into a ``CurrentTable``); with
    one, state is bounded and each window is appended once (file sink)."""
    sinks.prefer_rocksdb_state(silver_stream.sparkSession)
    if watermark is None:
        gold = metrics.window_metrics(silver_stream)
        current = CurrentTable(table, schemas.GOLD_30S, ["window_start", "symbol"], day="window_start")
        sinks.run_until_caught_up(sinks.foreach_batch(gold, current, checkpoint))
    else:
        bounded = silver_stream.withWatermark("book_time", f"{int(watermark.total_seconds())} seconds")
        gold = metrics.window_metrics(bounded)
        sinks.run_until_caught_up(sinks.append_files(gold, table, checkpoint, ["symbol"], stateful=True))


def bronze(spark: SparkSession, source: str, table: str, checkpoint: str, schema,
           max_files_per_trigger: int | None = None) -> None:
    """Pick up landed files into a bronze table unchanged (declared schema, no inference)."""
    stream = stream_table(spark, source, schema, max_files_per_trigger)
    sinks.run_until_caught_up(sinks.append_files(stream, table, checkpoint))


def read_bronze(spark: SparkSession, table: str, schema) -> DataFrame:
    """The bronze table written by ``bronze``."""
    return tables.read_table(spark, table, schema)


# ---------------------------------------------------------------- silver


def silver_orderbook(spark: SparkSession, source: str, silver: str, rules: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Clean landed book levels as they arrive, and keep the counts of all quality rules.

    Silver goes to the exactly-once file sink: a stream that reads it sees the rows of
    each micro-batch once, also when a batch had to run again."""
    stream = stream_book(spark, source, max_files_per_trigger)
    rows = quality.silver_orderbook(stream)
    sinks.run_until_caught_up(sinks.append_files(rows, silver, f"{checkpoint}/rows", LANDING_PARTITIONS))
    counts = quality.expectation_report(stream_book(spark, source, max_files_per_trigger))
    table = CurrentTable(rules, schemas.EXPECTATIONS, ["rule"])
    sinks.run_until_caught_up(sinks.foreach_batch(counts, table, f"{checkpoint}/rules"))


def read_silver_orderbook(spark: SparkSession, silver: str) -> DataFrame:
    """All silver rows written by the ``silver_orderbook`` stream."""
    return tables.read_table(spark, silver, schemas.SILVER_ORDERBOOK)


def read_rule_counts(spark: SparkSession, rules: str) -> DataFrame:
    """Rule counts over everything that the ``silver_orderbook`` stream has read."""
    return read_current(spark, rules, schemas.EXPECTATIONS)


def quality_monitor(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep the counts of all quality rules per day and product current as book levels land."""
    sinks.prefer_rocksdb_state(spark)
    counts = quality.daily_rule_counts(stream_book(spark, source, max_files_per_trigger))
    current = CurrentTable(table, schemas.DAILY_EXPECTATIONS, ["transaction_date", "symbol", "rule"], day="transaction_date")
    sinks.run_until_caught_up(sinks.foreach_batch(counts, current, checkpoint))


def read_quality_monitor(spark: SparkSession, table: str) -> DataFrame:
    """The current counts written by ``quality_monitor``."""
    return read_current(spark, table, schemas.DAILY_EXPECTATIONS)


def silver_ticker(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Type and enrich landed ticker rows as they arrive (stateless, exactly-once)."""
    stream = stream_ticker(spark, source, max_files_per_trigger)
    out = ticker_ops.silver_ticker(stream)
    sinks.run_until_caught_up(sinks.append_files(out, table, checkpoint, LANDING_PARTITIONS))


def whale_alerts(spark: SparkSession, source: str, table: str, checkpoint: str,
                 threshold: int = WHALE_THRESHOLD, max_files_per_trigger: int | None = None) -> None:
    """Append every cleaned level above ``threshold`` notional as it lands."""
    stream = stream_book(spark, source, max_files_per_trigger)
    alerts = quality.silver_orderbook(stream).where(F.col("notional_value") > decimals.dec(threshold)).select(
        *WHALE_ALERT_COLUMNS
    )
    sinks.run_until_caught_up(sinks.append_files(alerts, table, checkpoint, LANDING_PARTITIONS))


WHALE_ALERT_COLUMNS = ["symbol", "side", "price", "size", "book_time", "transaction_date", "notional_value"]


def read_whale_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts appended by ``whale_alerts``."""
    schema = schemas.SILVER_ORDERBOOK
    return spark.read.schema(schema).parquet(table).select(*WHALE_ALERT_COLUMNS)


# ---------------------------------------------------------------- gold


def gold_30s(spark: SparkSession, source: str, table: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> None:
    """Maintain the 30-second metrics from landed book levels.  No lateness bound:
    a late row updates its old window in the stored table."""
    silver = quality.silver_orderbook(stream_book(spark, source, max_files_per_trigger))
    stream_window_metrics(silver, table, checkpoint)


def read_gold_30s(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each window and product written by ``gold_30s``."""
    return read_current(spark, table, schemas.GOLD_30S)


def gold_30s_watermarked(spark: SparkSession, source: str, table: str, checkpoint: str,
                         lateness: dt.timedelta = dt.timedelta(minutes=1),
                         max_files_per_trigger: int | None = None) -> None:
    """The 30-second metrics with a lateness bound: state is dropped once the
    watermark passes a window, each window is appended once when final, and
    rows later than the bound are ignored."""
    silver = quality.silver_orderbook(stream_book(spark, source, max_files_per_trigger))
    stream_window_metrics(silver, table, checkpoint, lateness)


def read_appended_gold_30s(spark: SparkSession, table: str) -> DataFrame:
    """The finalized windows appended by ``gold_30s_watermarked``."""
    return tables.read_table(spark, table, schemas.GOLD_30S)


def daily(spark: SparkSession, source: str, table: str, checkpoint: str,
          max_files_per_trigger: int | None = None) -> None:
    """Maintain the daily metrics from landed book levels."""
    stream_daily_metrics(quality.silver_orderbook(stream_book(spark, source, max_files_per_trigger)), table, checkpoint)


def stream_daily_metrics(silver_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the daily metrics from a stream of cleaned levels."""
    sinks.prefer_rocksdb_state(silver_stream.sparkSession)
    current = CurrentTable(table, schemas.GOLD_DAILY, ["transaction_date", "symbol"], day="transaction_date")
    sinks.run_until_caught_up(sinks.foreach_batch(metrics.daily_metrics(silver_stream), current, checkpoint))


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each day and product written by ``daily``."""
    return read_current(spark, table, schemas.GOLD_DAILY)


# ---------------------------------------------------------------- the whole chain


def live_dashboard(spark: SparkSession, captures: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Take new order-book captures through landing and silver into both gold tables.

    Each step reads the table before it as a stream with its own checkpoint under
    ``root``, so a run that fails anywhere goes on from there when it is started again."""
    at = {name: f"{root}/{name}" for name in ("landing", "silver", "rules", "gold_30s", "gold_daily")}
    done = lambda name: f"{root}/_checkpoints/{name}"
    ingest_book(spark, captures, at["landing"], done("landing"), max_files_per_trigger)
    silver_orderbook(spark, at["landing"], at["silver"], at["rules"], done("silver"))
    for name, keep in (("gold_30s", stream_window_metrics), ("gold_daily", stream_daily_metrics)):
        keep(stream_table(spark, at["silver"], schemas.SILVER_ORDERBOOK), at[name], done(name))


# ---------------------------------------------------------------- tickers


def trade_tape(spark: SparkSession, source: str, table: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Maintain the de-duplicated trade tape: the state holds one row of partial
    aggregates per trade, and a trade seen again updates its row."""
    sinks.prefer_rocksdb_state(spark)
    stream = stream_ticker(spark, source, max_files_per_trigger)
    tape = ticker_ops.finish_tape(
        stream.where(F.col("trade_id").isNotNull()).groupBy("symbol", "trade_id").agg(*ticker_ops.tape_aggregates())
    )
    # Trade ids ascend, so a batch touches few ranges of them and rewrites no others.
    part = F.floor(F.col("trade_id").try_cast("decimal(38,0)") / TRADES_PER_PART)
    current = CurrentTable(table, schemas.TRADE_TAPE, ["symbol", "trade_id"], part=part)
    sinks.run_until_caught_up(sinks.foreach_batch(tape, current, checkpoint))


def read_trade_tape(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each trade written by ``trade_tape``."""
    return read_current(spark, table, schemas.TRADE_TAPE)


# ---------------------------------------------------------------- captures


def ingest_book(spark: SparkSession, source: str, landing: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Decode order-book captures as they arrive and land the levels.  Capture ids
    are de-duplicated in state across batches and restarts."""
    sinks.prefer_rocksdb_state(spark)
    stream = sinks.read_stream(spark, source, schemas.RESPONSES, max_files_per_trigger)
    sinks.run_until_caught_up(sinks.append_files(decode.decode_book(stream), landing, checkpoint, LANDING_PARTITIONS, stateful=True))


def ingest_ticker(spark: SparkSession, source: str, landing: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Decode ticker captures as they arrive and land them, once per capture id."""
    sinks.prefer_rocksdb_state(spark)
    stream = sinks.read_stream(spark, source, schemas.RESPONSES, max_files_per_trigger)
    sinks.run_until_caught_up(
        sinks.append_files(decode.decode_ticker(stream), landing, checkpoint, LANDING_PARTITIONS, stateful=True)
    )
