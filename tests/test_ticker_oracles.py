"""Ticker jobs agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tickvault.plans import tickers

CASES = [
    ("silver_ticker", tickers.SILVER_TICKER_SQL),
    ("ticker_trade_tape", tickers.TICKER_TRADE_TAPE_SQL),
    ("ticker_trade_vwap_daily", tickers.TICKER_TRADE_VWAP_DAILY_SQL),
    ("ticker_ohlc_30s", tickers.TICKER_OHLC_30S_SQL),
    ("ticker_spread_stats_daily", tickers.TICKER_SPREAD_STATS_DAILY_SQL),
    ("daily_market_report", tickers.DAILY_MARKET_REPORT_SQL),
    ("quote_vs_book_spread_hourly", tickers.QUOTE_VS_BOOK_SPREAD_HOURLY_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    df = getattr(tickers, name)(spark, sf_dir)
    assert_same_rows(df, duck, statement)
