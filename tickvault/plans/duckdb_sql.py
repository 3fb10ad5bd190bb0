"""SQL fragments for writing cross-check queries in DuckDB.

The plain-SQL statements beside each job restate what it computes in plain SQL
over the landed tables, so tests can compare the Spark job with an
independent engine.  DuckDB keeps 16 places in ``price × size`` and divides
decimals as doubles, so these fragments round the notional to 13 places
explicitly and compute half-up quotients with integer arithmetic.
"""

from __future__ import annotations

from tickvault.functions.rules import PRICE_BANDS, UNIVERSE, WHALE_THRESHOLD

UNIVERSE_LIST = ", ".join(f"'{s}'" for s in UNIVERSE)

DROP_RULES = {
    "valid_price": "price > 0",
    "valid_size": "size > 0",
    "valid_side": "side IN ('buy', 'sell')",
    "valid_symbol_list": f"symbol IN ({UNIVERSE_LIST})",
}

SILVER_WHERE = " AND ".join(DROP_RULES.values())
VALID_NO_UNIVERSE = "price > 0 AND size > 0 AND side IN ('buy', 'sell')"

NOTIONAL = "CAST(price * size AS DECIMAL(38,13))"

WARN_RULES = {
    name: f"(symbol <> '{sym}' OR price BETWEEN {lo} AND {hi})" for name, sym, lo, hi in PRICE_BANDS
}


def scaled(x: str) -> str:
    """A non-negative decimal as an integer count of 10^-13 units."""
    return f"CAST(REPLACE(CAST(CAST({x} AS DECIMAL(38,13)) AS VARCHAR), '.', '') AS HUGEINT)"


def half_up_millionths(num: str, den: str) -> str:
    """``num / den`` in millionths, rounded half up; null for a zero divisor."""
    a, b = scaled(num), scaled(den)
    return f"((2 * {a} * 1000000 + {b}) // NULLIF(2 * {b}, 0))"


def ratio6(num: str, den: str) -> str:
    """``num / den`` rounded half up to six places, as DECIMAL(38,6)."""
    return f"CAST(CAST({half_up_millionths(num, den)} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))"


def intent6(buy: str, sell: str) -> str:
    """Buy share in percent: the ratio rounded half up to six places, × 100."""
    q = half_up_millionths(buy, f"({buy} + {sell})")
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,6))"


def window_start(t: str = "book_time", seconds: int = 30) -> str:
    """Start of the epoch-aligned window of ``t`` in DuckDB."""
    step = seconds * 1_000_000
    return f"make_timestamp((epoch_us({t}) // {step}) * {step})"


def metric_sums(threshold: int = WHALE_THRESHOLD) -> str:
    """The six partial sums and counts every metric derives from."""
    return (
        "SUM(notional) FILTER (WHERE side = 'buy') AS b, "
        "SUM(notional) FILTER (WHERE side = 'sell') AS s, "
        "SUM(size) FILTER (WHERE side = 'buy') AS bs, "
        "SUM(size) FILTER (WHERE side = 'sell') AS ss, "
        f"COUNT(*) FILTER (WHERE side = 'buy' AND notional > {threshold}) AS bw, "
        f"COUNT(*) FILTER (WHERE side = 'sell' AND notional > {threshold}) AS sw"
    )


METRIC_SELECT = (
    "CAST(b AS DECIMAL(38,13)) AS total_buy_notional, CAST(s AS DECIMAL(38,13)) AS total_sell_notional, "
    f"{ratio6('b', 'bs')} AS vwap_buy, {ratio6('s', 'ss')} AS vwap_sell, "
    "bw AS buy_whale_orders, sw AS sell_whale_orders, "
    f"{intent6('b', 's')} AS buy_intent_percent"
)


def silver(where: str = SILVER_WHERE) -> str:
    """Cleaned levels with their 13-place notional, as a subquery."""
    return f"(SELECT *, {NOTIONAL} AS notional FROM book_levels WHERE {where})"


def metrics_query(keys: str, key_names: str, where: str = SILVER_WHERE, extra_where: str = "TRUE") -> str:
    """Metrics per group: ``keys`` are expressions with aliases, ``key_names`` the aliases."""
    return (
        f"SELECT {key_names}, {METRIC_SELECT} FROM ("
        f"SELECT {keys}, {metric_sums()} FROM {silver(where)} WHERE {extra_where} GROUP BY ALL)"
    )


GOLD_30S = metrics_query(
    f"{window_start()} AS window_start, {window_start()} + INTERVAL 30 SECOND AS window_end, symbol",
    "window_start, window_end, symbol",
    extra_where="book_time IS NOT NULL",
)

GOLD_DAILY = metrics_query("transaction_date, symbol", "transaction_date, symbol")

AS_OF_CUTOFF = "TIMESTAMP '2026-03-03 12:00:00'"

DELTA = (
    "CAST(total_buy_notional AS DECIMAL(38,13)) - CAST(total_sell_notional AS DECIMAL(38,13))"
)
