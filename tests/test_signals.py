"""Signal and reconciliation jobs agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tickvault.plans import signals

CASES = [
    ("trades_against_book", signals.TRADES_AGAINST_BOOK_SQL),
    ("intent_signal_backtest", signals.INTENT_SIGNAL_BACKTEST_SQL),
    ("whale_wall_outcomes", signals.WHALE_WALL_OUTCOMES_SQL),
    ("gold_tables_reconciliation", signals.GOLD_TABLES_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, name, statement):
    assert assert_same_rows(getattr(signals, name)(spark, sf_dir), duck, statement) > 0
