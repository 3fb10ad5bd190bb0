"""Properties of the metrics over generated books (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tickvault.operators import metrics, quality
from tickvault.sources import schemas

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

level = st.tuples(
    st.sampled_from(["BTC-USD", "ETH-USD"]),
    st.sampled_from(["buy", "sell"]),
    st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("200000"), places=8),
    # Sizes from 0.001 keep the 13-place rounding of each notional far below
    # the six-place VWAP, so the price-range bound holds exactly.
    st.decimals(min_value=Decimal("0.001"), max_value=Decimal("50"), places=8),
    st.integers(min_value=0, max_value=89),
)


def _frame(spark, rows):
    data = [(s, side, p, q, 1, BASE + dt.timedelta(seconds=sec), BASE.date()) for s, side, p, q, sec in rows]
    return spark.createDataFrame(data, schemas.BOOK_LEVELS)


def _gold(spark, rows):
    df = metrics.window_metrics(quality.silver_orderbook(_frame(spark, rows)))
    return {(r.window_start, r.symbol): r for r in df.collect()}


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(level, min_size=1, max_size=25))
def test_order_free_bounded_and_additive(spark, rows):
    gold = _gold(spark, rows)
    assert gold == _gold(spark, list(reversed(rows)))
    doubled = _gold(spark, rows + rows)
    for key, r in gold.items():
        if r.buy_intent_percent is not None:
            assert Decimal(0) <= r.buy_intent_percent <= Decimal(100)
        for side, vwap in (("buy", r.vwap_buy), ("sell", r.vwap_sell)):
            prices = [p for s, sd, p, q, sec in rows
                      if (s, sd) == (key[1], side) and BASE + dt.timedelta(seconds=sec - sec % 30) == key[0].replace(tzinfo=dt.timezone.utc)]
            if vwap is not None and prices:
                assert min(prices) - Decimal("0.000001") <= vwap <= max(prices) + Decimal("0.000001")
        d = doubled[key]
        assert d.buy_whale_orders == 2 * r.buy_whale_orders and d.sell_whale_orders == 2 * r.sell_whale_orders
        if r.total_buy_notional is not None:
            assert d.total_buy_notional == 2 * r.total_buy_notional
        assert (d.vwap_buy, d.vwap_sell, d.buy_intent_percent) == (r.vwap_buy, r.vwap_sell, r.buy_intent_percent)
