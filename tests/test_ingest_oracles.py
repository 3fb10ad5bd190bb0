"""Decoding, drift and feed-health jobs agree with independent DuckDB JSON statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tickvault.plans import ingest

CASES = [
    ("ingest_book_responses", ingest.INGEST_BOOK_RESPONSES_SQL),
    ("ingest_ticker_responses", ingest.INGEST_TICKER_RESPONSES_SQL),
    ("ticker_end_to_end", ingest.TICKER_END_TO_END_SQL),
    ("orderbook_end_to_end", ingest.ORDERBOOK_END_TO_END_SQL),
    ("response_status_summary", ingest.RESPONSE_STATUS_SUMMARY_SQL),
    ("response_latency", ingest.RESPONSE_LATENCY_SQL),
    ("schema_drift_report", ingest.SCHEMA_DRIFT_REPORT_SQL),
    ("rescue_book_drift", ingest.RESCUE_BOOK_DRIFT_SQL),
    ("rescue_ticker_drift", ingest.RESCUE_TICKER_DRIFT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    assert_same_rows(getattr(ingest, name)(spark, sf_dir), duck, statement)
