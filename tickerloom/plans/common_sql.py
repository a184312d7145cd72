"""Shared DuckDB SQL expressions and CTEs."""

from tickerloom.schemas import PROFILE_KEYS


def utc_date(expr: str) -> str:
    """Return SQL that parses a vendor date string to a UTC date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d([+-]\d\d:\d\d)?)?')
        THEN make_timestamp(epoch_us(
            try_cast({expr} || substr(' 00:00:00+00:00', length({expr}) - 9) AS TIMESTAMPTZ)))::DATE END"""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def to_decimal(value: str, decimal_type: str) -> str:
    """Return SQL that casts a finite double to a decimal via its shortest string form, or null on overflow."""
    return f"try_cast(({value})::VARCHAR AS {decimal_type})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for double-precision division that yields null when the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def rounded_divide(
    numerator: str, denominator: str, precision: int = 10, scale: int = 4
) -> str:
    """Return SQL that divides decimals using integer arithmetic, rounding half away from zero."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(32, 4) * 10000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"try_cast(({unscaled_value})::DECIMAL(32, 0) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def ticks(price: str) -> str:
    """Return SQL that converts a stored price to integer ticks of 0.0001."""
    return f"({price}::DECIMAL(24, 4) * 10000)::HUGEINT"


def trailing_window(window_size: int) -> str:
    """Return an OVER clause for the trailing ``window_size`` rows per ticker, including the current row."""
    return f"OVER (PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"


OVER_TICKER = "OVER (PARTITION BY ticker ORDER BY date)"

PROFILES = f"""profiles AS (
    SELECT row_id, run_at, ticker, {", ".join(f"body ->> '{k}' AS {name}" for name, k in PROFILE_KEYS.items())}
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM raw_profiles)
    WHERE json_type(body) = 'OBJECT')"""

CLEAN_PRICES = f"""clean_prices AS (
    SELECT row_id, run_at, ticker, day AS date, {finite_or_null("open")} AS open, {finite_or_null("high")} AS high,
        {finite_or_null("low")} AS low, close, close AS adj_close, volume
    FROM (SELECT *, {utc_date("date")} AS day FROM raw_prices)
    WHERE ticker IS NOT NULL AND isfinite(close) AND day IS NOT NULL)"""

BARS = f"""bars AS (
    SELECT *, row_number() {OVER_TICKER} AS n, t - lag(t) {OVER_TICKER} AS step,
        (t - lag(t) {OVER_TICKER})::DOUBLE / lag(t) {OVER_TICKER} AS r
    FROM (SELECT *, adj_close::DOUBLE AS c, {ticks("adj_close")} AS t FROM stock_prices WHERE adj_close > 0))"""

PERIODS = """calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () - 1 AS last_i
    FROM (SELECT DISTINCT date FROM stock_prices)),
periods AS (
    SELECT a.date AS rebal_date, (row_number() OVER (ORDER BY a.i) - 1)::INT AS period_index,
        a.i::INT AS calendar_index, b.date AS exit_date, (b.i - a.i)::INT AS sessions
    FROM calendar a JOIN calendar b ON b.i = least(a.i + 63, a.last_i)
    WHERE a.i % 63 = 0 AND a.date >= DATE '2020-07-01' AND a.i < a.last_i)"""
