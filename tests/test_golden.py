"""Hand-checked cases: thresholds, window edges, nulls, rounding and bad payloads.

Every row and payload here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tickvault.operators import decode, metrics, quality, serving
from tickvault.operators import ticker as ticker_ops
from tickvault.sources import schemas

D = Decimal
DAY = dt.date(2024, 1, 1)


def t(sec: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


BOOK = [
    ("BTC-USD", "buy", D("50000"), D("2"), 1, t(0), DAY),
    ("BTC-USD", "buy", D("49000"), D("3"), 1, t(0), DAY),
    ("BTC-USD", "sell", D("51000"), D("1"), 1, t(29.999999), DAY),
    ("BTC-USD", "sell", D("52000"), D("2"), 1, t(30), DAY),
    ("DOGE-USD", "buy", D("2"), D("10"), 1, t(0), DAY),
    ("DOGE-USD", "sell", D("1"), D("40"), 1, t(0), DAY),
    ("ETH-USD", "buy", D("2500"), D("1"), 1, None, DAY),
    ("BTC-USD", "buy", None, D("1"), 1, t(0), DAY),
    ("ETH-USD", "buy", D("2500"), D("0"), 1, t(0), DAY),
    ("SOL-USD", "BUY", D("150"), D("1"), 1, t(0), DAY),
    ("ADA-USD", None, D("0.6"), D("1"), 1, t(0), DAY),
    ("XRP-USD", "buy", D("0.5"), D("1"), 1, t(0), DAY),
]


@pytest.fixture(scope="module")
def book(spark):
    return spark.createDataFrame(BOOK, schemas.BOOK_LEVELS)


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_silver_keeps_rows_one_to_seven(book):
    silver = quality.silver_orderbook(book)
    assert silver.count() == 7
    assert dict(silver.dtypes)["notional_value"] == "decimal(38,13)"


def test_rule_counts(book):
    report = {r.rule: (r.action, r.passed, r.failed) for r in quality.expectation_report(book).collect()}
    assert report["valid_price"] == ("drop", 11, 1)
    assert report["valid_size"] == ("drop", 11, 1)
    assert report["valid_side"] == ("drop", 10, 2)
    assert report["valid_symbol_list"] == ("drop", 11, 1)
    assert report["doge_price_reasonable"] == ("warn", 6, 1)
    assert report["btc_price_reasonable"] == ("warn", 7, 0)


def test_quarantine_and_silver_partition_the_input(book):
    q = quality.quarantine(book).collect()
    assert len(q) == 5
    assert sorted(tuple(r.failed_rules) for r in q) == sorted(
        [("valid_price",), ("valid_size",), ("valid_side",), ("valid_side",), ("valid_symbol_list",)]
    )


def test_window_metrics(book):
    gold = _by(metrics.window_metrics(quality.silver_orderbook(book)).collect(), "window_start", "symbol")
    assert len(gold) == 3
    first = gold[(t(0).replace(tzinfo=None), "BTC-USD")]
    assert (first.total_buy_notional, first.total_sell_notional) == (D("247000"), D("51000"))
    assert (first.vwap_buy, first.vwap_sell) == (D("49400"), D("51000"))
    assert (first.buy_whale_orders, first.sell_whale_orders) == (1, 0)
    assert first.buy_intent_percent == D("82.885900")
    doge = gold[(t(0).replace(tzinfo=None), "DOGE-USD")]
    assert doge.buy_intent_percent == D("33.333300")
    second = gold[(t(30).replace(tzinfo=None), "BTC-USD")]
    assert second.total_buy_notional is None and second.vwap_buy is None
    assert (second.buy_whale_orders, second.sell_whale_orders) == (0, 1)
    assert second.buy_intent_percent is None
    assert second.window_end == t(60).replace(tzinfo=None)


def test_daily_metrics(book):
    daily = _by(metrics.daily_metrics(quality.silver_orderbook(book)).collect(), "symbol")
    btc = daily[("BTC-USD",)]
    assert (btc.total_sell_notional, btc.vwap_sell, btc.buy_intent_percent) == (
        D("155000"), D("51666.666667"), D("61.442800"))
    eth = daily[("ETH-USD",)]
    assert (eth.total_buy_notional, eth.total_sell_notional, eth.buy_intent_percent) == (D("2500"), None, None)


def test_notional_delta_and_lookback(book):
    gold = metrics.window_metrics(quality.silver_orderbook(book))
    deltas = {(r.window_start, r.symbol): r.notional_delta for r in serving.market_trend(gold, "2024-01-02 00:00:00").collect()}
    assert sorted(deltas.values(), key=lambda v: (v is None, v)) == [D("-20"), D("196000"), None]
    later = serving.recent_windows(gold, "2024-01-02 00:00:01").collect()
    assert [(r.window_start, r.symbol) for r in later] == [(t(30).replace(tzinfo=None), "BTC-USD")]


def test_replayed_snapshot_doubles_totals_only(spark, book):
    twice = book.unionByName(book)
    one = _by(metrics.window_metrics(quality.silver_orderbook(book)).collect(), "window_start", "symbol")
    two = _by(metrics.window_metrics(quality.silver_orderbook(twice)).collect(), "window_start", "symbol")
    for k, a in one.items():
        b = two[k]
        assert b.buy_whale_orders == 2 * a.buy_whale_orders
        assert (b.vwap_buy, b.vwap_sell, b.buy_intent_percent) == (a.vwap_buy, a.vwap_sell, a.buy_intent_percent)


def test_tiny_totals_give_null_intent(spark):
    tiny = D("0.00000001")
    rows = [("BTC-USD", s, tiny, tiny, 1, t(0), DAY) for s in ("buy", "sell")]
    out = metrics.window_metrics(quality.silver_orderbook(spark.createDataFrame(rows, schemas.BOOK_LEVELS))).first()
    assert out.total_buy_notional == 0 and out.total_sell_notional == 0
    assert out.buy_intent_percent is None


def test_price_on_band_limit_is_not_a_warning(spark):
    rows = [("BTC-USD", "buy", D("10000"), D("1"), 1, t(0), DAY), ("BTC-USD", "buy", D("1000000"), D("1"), 1, t(0), DAY)]
    assert quality.price_band_warnings(spark.createDataFrame(rows, schemas.BOOK_LEVELS)).count() == 0


# ---------------------------------------------------------------- payloads

FETCHED = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)


def _responses(spark, items):
    rows = [(i, sym, status, body, fetched) for i, (sym, status, body, fetched) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _book_payload(bids, asks=None, time="2024-01-01T00:00:00Z"):
    body = {"bids": bids, "time": time}
    if asks is not None:
        body["asks"] = asks
    return json.dumps(body)


def test_book_payload_three_rows(spark):
    body = _book_payload([["50000", "2", 3], ["49000", "3", 1]], [["51000", "1", 2]])
    rows = decode.decode_book(_responses(spark, [("BTC-USD", 200, body, FETCHED)])).collect()
    assert sorted(r.side for r in rows) == ["buy", "buy", "sell"]
    assert {r.total_orders for r in rows} == {3, 1, 2}


def test_first_fifty_levels_in_payload_order(spark):
    bids = [[str(1000 - (i * 7) % 60), "1", 1] for i in range(60)]
    asks = [[str(2000 + (i * 11) % 60), "1", 1] for i in range(60)]
    df = decode.decode_book(_responses(spark, [("BTC-USD", 200, _book_payload(bids, asks), FETCHED)]))
    got = df.collect()
    assert len(got) == 100
    assert sorted(r.price for r in got if r.side == "buy") == sorted(D(b[0]) for b in bids[:50])


def test_missing_side_and_bad_captures(spark):
    items = [
        ("BTC-USD", 200, _book_payload([["1", "1", 1]]), FETCHED),
        ("BTC-USD", 429, '{"message":"rate limited"}', FETCHED),
        ("BTC-USD", 200, '{"bids": [["1", "1", 1]], "asks": [["2"', FETCHED),
        ("BTC-USD", 200, None, FETCHED),
        ("BTC-USD", 200, "<html></html>", FETCHED),
    ]
    rows = decode.decode_book(_responses(spark, items)).collect()
    assert [r.side for r in rows] == ["buy"]


def test_bad_numbers_become_null_and_rounding_is_half_up(spark):
    bids = [["abc", "1", 1], ["1000000000000", "1", 1], ["0.123456785", "1", 1], [2.5, "1", "x"]]
    rows = decode.decode_book(_responses(spark, [("BTC-USD", 200, _book_payload(bids), FETCHED)])).collect()
    prices = [r.price for r in rows]
    assert prices.count(None) == 2
    assert D("0.12345679") in prices and D("2.5") in prices
    assert [r.total_orders for r in rows if r.price == D("2.5")] == [None]


def test_fetch_date_and_window_use_different_clocks(spark):
    body = _book_payload([["1", "1", 1]], time="2024-01-01T23:59:59.123456789Z")
    fetched = dt.datetime(2024, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
    row = decode.decode_book(_responses(spark, [("BTC-USD", 200, body, fetched)])).first()
    assert row.transaction_date == dt.date(2024, 1, 2)
    assert row.book_time == dt.datetime(2024, 1, 1, 23, 59, 59, 123456)


def test_redelivered_capture_is_decoded_once(spark):
    body = _book_payload([["1", "1", 1]])
    rows = [(7, "BTC-USD", 200, body, FETCHED), (7, "BTC-USD", 200, body, FETCHED)]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    assert decode.decode_book(df).count() == 1


TICKER = {"ask": "50001.5", "bid": "50000", "volume": "1200", "trade_id": 42, "price": "50001", "size": "0.5",
          "rfq_volume": "3", "time": "2024-01-01T00:00:01Z"}


def test_ticker_decode_and_enrich(spark):
    crossed = dict(TICKER, ask="49999", extra={"a": [1, 2]})
    items = [("BTC-USD", 200, json.dumps(TICKER), FETCHED), ("ETH-USD", 200, json.dumps(crossed), FETCHED)]
    landed = decode.decode_ticker(_responses(spark, items))
    silver = _by(ticker_ops.silver_ticker(landed).collect(), "symbol")
    assert silver[("BTC-USD",)].bid_ask_spread == D("1.5")
    assert silver[("BTC-USD",)].notional_value == D("25000.5")
    assert silver[("ETH-USD",)].bid_ask_spread == D("-1")
    assert {r.trade_id for r in landed.collect()} == {"42"}
    rescued = _by(decode.rescue_ticker(_responses(spark, items)).collect(), "symbol")
    assert rescued[("ETH-USD",)].unknown_keys == {"extra": '{"a":[1,2]}'}
    assert rescued[("BTC-USD",)].unknown_keys == {}


def test_rescue_reports_bad_fields_sorted(spark):
    bad = dict(TICKER, trade_id="x1", ask="", time="yesterday")
    del bad["rfq_volume"]
    items = [("BTC-USD", 200, json.dumps(bad), FETCHED), ("BTC-USD", 200, "{not json", FETCHED)]
    rows = sorted(decode.rescue_ticker(_responses(spark, items)).collect(), key=lambda r: r.capture_id)
    assert rows[0].bad_fields == ["ask", "time", "trade_id"] and rows[0].malformed is False
    assert rows[1].malformed is True and rows[1].bad_fields is None


def test_rescue_book_counts_bad_entries(spark):
    body = json.dumps({"bids": [["abc", "1", 1], ["1", "", 1], ["1", "1", 1]], "asks": [], "sequence": 5})
    row = decode.rescue_book(_responses(spark, [("BTC-USD", 200, body, FETCHED)])).first()
    assert (row.malformed, row.bad_entries, row.bad_time) == (False, 2, True)
    assert row.unknown_keys == {"sequence": "5"}


def test_single_rules_and_per_side_aggregates(book):
    assert quality.valid_price(book).count() == 11
    assert quality.valid_size(book).count() == 11
    assert quality.valid_side(book).count() == 10
    assert quality.valid_symbol_list(book).count() == 11
    flags = quality.price_band_flags(quality.silver_orderbook(book))
    assert flags.where("NOT doge_price_reasonable").count() == 1
    silver = quality.silver_orderbook(book)
    keys = ["transaction_date", "symbol"]
    vwap = _by(metrics.side_vwap_by(silver, keys).collect(), "symbol")
    assert vwap[("BTC-USD",)].vwap_sell == D("51666.666667")
    whales = _by(metrics.whale_counts_by(silver, keys).collect(), "symbol")
    assert (whales[("BTC-USD",)].buy_whale_orders, whales[("BTC-USD",)].sell_whale_orders) == (1, 1)
    intent = _by(metrics.buy_intent_by(silver, keys).collect(), "symbol")
    assert intent[("BTC-USD",)].buy_intent_percent == D("61.442800")
    assert intent[("ETH-USD",)].buy_intent_percent is None
