"""Streams equal their batch counterparts across a stop, a restart and a retry."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from tickvault.functions import payloads
from tickvault.operators import decode, metrics, quality, serving
from tickvault.operators import ticker as ticker_ops
from tickvault.plans import orderbook
from tickvault.sources import schemas, tables
from tickvault.streaming import jobs, sinks
from tickvault.streaming.current import CurrentTable, read_current


def _deliveries(spark, df, parts: int, dest: str):
    """Split a table into ``parts`` files by position in file order."""
    numbered = tables.with_file_order(df)
    n = numbered.count()
    chunked = numbered.withColumn("_chunk", F.floor(F.col("_row") * parts / n))
    cols = df.columns

    def deliver(chunks):
        for i in chunks:
            chunked.where(F.col("_chunk") == i).orderBy("_row").select(*cols).coalesce(1).write.mode(
                "append"
            ).parquet(dest)

    return deliver


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tickvault-test-")


def _run_twice(spark, sf_dir, table, schema, work, run):
    source = tables.read_table(spark, tables.table_path(sf_dir, table), schema)
    deliver = _deliveries(spark, source, 4, f"{work}/incoming")
    deliver(range(2))
    run(f"{work}/incoming")
    deliver(range(2, 4))
    run(f"{work}/incoming")
    return source


def test_gold_30s_stream_equals_batch(spark, sf_dir, work):
    source = _run_twice(spark, sf_dir, "book_levels", schemas.BOOK_LEVELS, work,
                        lambda src: jobs.gold_30s(spark, src, f"{work}/gold", f"{work}/ck", 1))
    _same(jobs.read_gold_30s(spark, f"{work}/gold"), metrics.window_metrics(quality.silver_orderbook(source)))


def test_daily_stream_equals_batch(spark, sf_dir, work):
    source = _run_twice(spark, sf_dir, "book_levels", schemas.BOOK_LEVELS, work,
                        lambda src: jobs.daily(spark, src, f"{work}/gold", f"{work}/ck", 1))
    _same(jobs.read_daily(spark, f"{work}/gold"), metrics.daily_metrics(quality.silver_orderbook(source)))


def test_silver_stream_rows_and_rule_counts(spark, sf_dir, work):
    source = _run_twice(spark, sf_dir, "book_levels", schemas.BOOK_LEVELS, work,
                        lambda src: jobs.silver_orderbook(spark, src, f"{work}/silver", f"{work}/rules",
                                                          f"{work}/ck", 1))
    _same(jobs.read_silver_orderbook(spark, f"{work}/silver"), quality.silver_orderbook(source))
    _same(jobs.read_rule_counts(spark, f"{work}/rules"), quality.expectation_report(source))


def test_trade_tape_stream_equals_batch(spark, sf_dir, work):
    source = _run_twice(spark, sf_dir, "ticker_quotes", schemas.TICKER_QUOTES, work,
                        lambda src: jobs.trade_tape(spark, src, f"{work}/tape", f"{work}/ck", 1))
    _same(jobs.read_trade_tape(spark, f"{work}/tape"), ticker_ops.trade_tape(source))


def test_ingest_stream_decodes_each_capture_once(spark, sf_dir, work):
    source = tables.read_table(spark, tables.table_path(sf_dir, "book_responses"), schemas.RESPONSES)
    deliver = _deliveries(spark, source, 3, f"{work}/incoming")
    deliver(range(2))
    jobs.ingest_book(spark, f"{work}/incoming", f"{work}/landing", f"{work}/ck", 1)
    # Re-deliver the first chunk: every capture in it was already decoded.
    deliver(range(3))
    jobs.ingest_book(spark, f"{work}/incoming", f"{work}/landing", f"{work}/ck", 1)
    _same(tables.read_table(spark, f"{work}/landing", schemas.BOOK_LEVELS), decode.decode_book(source))


def test_trade_tape_keeps_one_row_per_trade(spark, work):
    """However many batches see a trade, the table holds two slots for its range of ids."""
    quote = lambda trade, price: ("BTC-USD", None, None, None, trade, Decimal(price), Decimal("1"), None, None, dt.date(2024, 1, 1))
    for n in range(5):
        rows = [quote("7", "10"), quote("x", "11"), quote(str(5_000_000 + n), "12")]
        spark.createDataFrame(rows, schemas.TICKER_QUOTES).coalesce(1).write.mode("append").parquet(f"{work}/incoming")
        jobs.trade_tape(spark, f"{work}/incoming", f"{work}/tape", f"{work}/ck", 1)
    tape = {r.trade_id: r.polls for r in jobs.read_trade_tape(spark, f"{work}/tape").collect()}
    assert tape == {"7": 5, "x": 5, **{str(5_000_000 + n): 1 for n in range(5)}}
    assert len(glob.glob(f"{work}/tape/*/*/")) <= 6


def test_a_hot_day_is_written_by_several_tasks(spark, work):
    rows = spark.range(40_000).selectExpr("'BTC-USD' symbol", "date'2024-01-01' transaction_date", "sha2(string(id), 512) text")
    rows.write.parquet(f"{work}/incoming")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        for stateful in (False, True):
            stream = sinks.read_stream(spark, f"{work}/incoming", rows.schema)
            out = f"{work}/out-{stateful}"
            stream = stream.dropDuplicates(["text"]) if stateful else stream
            sinks.run_until_caught_up(sinks.append_files(stream, out, f"{out}-ck", ["transaction_date", "symbol"], stateful))
            assert len(glob.glob(f"{out}/*/*/*.parquet")) > 1
            assert spark.read.parquet(out).count() == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_late_row_updates_its_old_window(spark, work):
    """A row an hour older than rows already processed, after a restart, updates
    its window; with a one-minute watermark it is dropped instead."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def level(sec, price):
        return ("BTC-USD", "sell", Decimal(price), Decimal("1"), 1, base + dt.timedelta(seconds=sec), base.date())

    first = [level(0, "51000"), level(3600, "52000")]
    late = [level(29.999999, "50000")]
    src = f"{work}/incoming"
    spark.createDataFrame(first, schemas.BOOK_LEVELS).coalesce(1).write.mode("append").parquet(src)
    jobs.gold_30s(spark, src, f"{work}/gold", f"{work}/ck", 1)
    jobs.gold_30s_watermarked(spark, src, f"{work}/wm", f"{work}/wmck", dt.timedelta(minutes=1), 1)
    spark.createDataFrame(late, schemas.BOOK_LEVELS).coalesce(1).write.mode("append").parquet(src)
    jobs.gold_30s(spark, src, f"{work}/gold", f"{work}/ck", 1)
    jobs.gold_30s_watermarked(spark, src, f"{work}/wm", f"{work}/wmck", dt.timedelta(minutes=1), 1)
    gold = {r.window_start: r for r in jobs.read_gold_30s(spark, f"{work}/gold").collect()}
    first_window = base.replace(tzinfo=None)
    assert gold[first_window].total_sell_notional == Decimal("101000")
    watermarked = {r.window_start: r for r in jobs.read_appended_gold_30s(spark, f"{work}/wm").collect()}
    assert watermarked[first_window].total_sell_notional == Decimal("51000")


def test_payload_keys_are_the_decoder_keys():
    assert set(payloads.BOOK_KEYS) == {"bids", "asks", "time"}


def test_current_table_stays_small_and_survives_a_retry(spark, work):
    schema = spark.createDataFrame([], "at timestamp, symbol string, total int").schema
    table = CurrentTable(f"{work}/t", schema, ["at", "symbol"], day="at")
    day = dt.datetime(2024, 1, 1)
    want = {}
    for batch_id in range(6):
        rows = [(day, "BTC-USD", batch_id), (day + dt.timedelta(days=batch_id % 2), f"P{batch_id}", batch_id), (None, "ETH-USD", batch_id)]
        for _ in range(2):
            table(spark.createDataFrame(rows, schema), batch_id)
        want.update({r[:2]: r[2] for r in rows})
    got = read_current(spark, f"{work}/t", schema).collect()
    assert len(got) == len(want) and {(r["at"], r["symbol"]): r["total"] for r in got} == want
    assert len(glob.glob(f"{work}/t/*/*")) <= 6  # three days with two slots each


def test_live_chain_counts_a_failed_batch_once(spark, sf_dir, work, monkeypatch):
    """Silver and gold equal the batch jobs although a gold batch fails after its write and runs again."""
    source = tables.read_table(spark, tables.table_path(sf_dir, "book_responses"), schemas.RESPONSES)
    deliver = _deliveries(spark, source, 3, f"{work}/incoming")
    deliver(range(2))
    write = CurrentTable.__call__

    def fail_once(self, batch, batch_id):
        write(self, batch, batch_id)
        monkeypatch.setattr(CurrentTable, "__call__", write)
        raise RuntimeError("lost after writing")

    jobs.live_dashboard(spark, f"{work}/incoming", f"{work}/live", 1)
    deliver(range(1, 3))  # the second delivery comes again
    monkeypatch.setattr(CurrentTable, "__call__", fail_once)
    with pytest.raises(Exception, match="lost after writing"):
        jobs.live_dashboard(spark, f"{work}/incoming", f"{work}/live", 1)
    jobs.live_dashboard(spark, f"{work}/incoming", f"{work}/live", 1)
    book = decode.decode_book(source)
    silver = quality.silver_orderbook(book)
    _same(jobs.read_silver_orderbook(spark, f"{work}/live/silver"), silver)
    _same(jobs.read_rule_counts(spark, f"{work}/live/rules"), quality.expectation_report(book))
    gold = metrics.window_metrics(silver)
    _same(jobs.read_gold_30s(spark, f"{work}/live/gold_30s"), gold)
    _same(jobs.read_daily(spark, f"{work}/live/gold_daily"), metrics.daily_metrics(silver))
    serving.register_views(spark, {"current_30s": jobs.read_gold_30s(spark, f"{work}/live/gold_30s")})
    as_of = "2026-03-04 12:00:00"
    for name in ("vwap_trend", "buy_intent_trend", "notional_trend", "whale_trend", "market_trend"):
        _same(serving.run_dashboard_sql(spark, name, as_of, "current_30s"), getattr(serving, name)(gold, as_of))


def test_quality_monitor_counts_each_row_once(spark, sf_dir, duck, tmp_path):
    book = tables.book_levels(spark, sf_dir)
    source, table, done = (f"{tmp_path}/{name}" for name in ("landing", "counts", "checkpoint"))
    for part in book.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(2).write.mode("append").parquet(source)
        jobs.quality_monitor(spark, source, table, done, max_files_per_trigger=1)
    jobs.quality_monitor(spark, source, table, done)
    counts = jobs.read_quality_monitor(spark, table)
    assert_same_rows(counts, duck, orderbook.DAILY_RULE_COUNTS_SQL)
    failed = {r.rule: r.failed for r in counts.groupBy("rule").agg(F.sum("failed").alias("failed")).collect()}
    assert failed == {r.rule: r.failed for r in quality.expectation_report(book).collect()}
