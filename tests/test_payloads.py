"""Odd payloads (made up for these tests), and writes that don't depend on session settings."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from tickvault.operators import decode
from tickvault.sources import tables

FORM = "capture_id long, symbol string, status_code int, payload string, fetched_at timestamp"


def captures(spark, *payloads):
    at = dt.datetime(2026, 3, 2, 10)
    return spark.createDataFrame([(i, "BTC-USD", 200, p, at) for i, p in enumerate(payloads)], FORM)


def book(bids, time="2026-03-02T09:59:59.5Z"):
    return json.dumps({"bids": bids, "asks": [["2", "1", 1]], "time": time})


@pytest.mark.parametrize("odd", ["x", 5, {"p": 1}, None])
@pytest.mark.parametrize("place", [0, 90])
def test_an_odd_entry_leaves_the_rest_of_its_side(spark, odd, place):
    bids = [[str(i + 1), "1", 1] for i in range(100)]
    bids[place] = odd
    df = captures(spark, book(bids))
    prices = [r.price for r in decode.decode_book(df).where("side = 'buy'").collect()]
    assert prices == [None if i == place else Decimal(i + 1) for i in range(50)]
    assert decode.rescue_book(df).head().bad_entries == (place < 50)


def test_bare_numbers_keep_their_digits(spark):
    df = captures(spark, '{"bids": [[12345678901.12345678, 0.10000000, 2]], "time": "2026-03-02T09:00:00Z"}')
    row = decode.decode_book(df).head()
    assert (row.price, row.size, row.total_orders) == (Decimal("12345678901.12345678"), Decimal("0.1"), 2)
    row = decode.decode_ticker(captures(spark, '{"price": 12345678901.12345678, "trade_id": 1234567890123456789}')).head()
    assert (row.price, row.trade_id) == (Decimal("12345678901.12345678"), "1234567890123456789")


def test_text_after_the_object_and_other_json(spark):
    good = book([["1", "1", 1]])
    df = captures(spark, good + " trailing", good + "," + good, "[]", "5", "", None, good[:-3], "null")
    assert decode.decode_book(df).count() == 0
    assert decode.decode_ticker(df).count() == 0
    for report in (decode.rescue_book(df), decode.rescue_ticker(df)):
        assert all(r.malformed and r.unknown_keys is None for r in report.collect())


def test_a_time_needs_a_date(spark):
    df = captures(spark, book([["1", "1", 1]], "12:30"), book([["1", "1", 1]], "2026-03-02"))
    assert {r.book_time for r in decode.decode_book(df).collect()} == {None}
    assert all(r.bad_time for r in decode.rescue_book(df).collect())


def test_each_payload_is_parsed_once(spark):
    df = captures(spark, book([["1", "1", 1]]))
    for job in (decode.decode_book, decode.decode_ticker, decode.rescue_book, decode.rescue_ticker):
        plan = job(df)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parse") == 1, plan


def test_full_overwrite_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        tables.write_table(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"), path, ["k"])
        tables.write_table(spark.createDataFrame([(2, 3)], "k int, v int"), path, ["k"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()] == [(2, 3)]


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: "yarn" if key == "spark.master" else default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.checkpoint_root(Session)
