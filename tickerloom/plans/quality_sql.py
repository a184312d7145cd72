"""DuckDB SQL equivalents of the data quality checks and profiling queries."""

from tickerloom.plans.common_sql import (
    CLEAN_PRICES,
    OVER_TICKER,
    PROFILES,
    to_decimal,
    utc_date,
)
from tickerloom.schemas import PRICE_COLUMNS, TABLES


def _numeric_violations(table: str, columns: str, decimal_type: str) -> str:
    return f"""SELECT DISTINCT '{table}' AS source_table, row_id, column_name, ticker,
    CASE WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN 'infinite' ELSE 'overflow' END AS reason
FROM (UNPIVOT {table} ON {columns} INTO NAME column_name VALUE x) WHERE {to_decimal("x", decimal_type)} IS NULL"""


_AMOUNTS = "COLUMNS(* EXCLUDE (row_id, run_at, ticker, date, report_period, basic_eps, diluted_eps))"

STORAGE_TYPE_VIOLATIONS_SQL = f"""WITH {PROFILES}
{_numeric_violations("raw_prices", "open, high, low, close", "DECIMAL(15, 4)")}
UNION ALL {_numeric_violations("raw_financials", _AMOUNTS, "DECIMAL(20, 2)")}
UNION ALL {_numeric_violations("raw_financials", "basic_eps, diluted_eps", "DECIMAL(10, 4)")}
UNION ALL {_numeric_violations("raw_financials_quarterly", _AMOUNTS, "DECIMAL(20, 2)")}
UNION ALL {_numeric_violations("raw_financials_quarterly", "basic_eps, diluted_eps", "DECIMAL(10, 4)")}
UNION ALL SELECT 'raw_profiles', row_id, if(field = 'name', 'longName', field), ticker, 'too_long'
FROM (UNPIVOT profiles ON name, website, sector, industry, country, currency INTO NAME field VALUE x)
WHERE length(x) > CASE WHEN field IN ('name', 'website') THEN 255 WHEN field = 'currency' THEN 10 ELSE 100 END"""

KEY_VIOLATIONS_SQL = f"""WITH keyed AS (
    SELECT 'raw_profiles' AS source_table, ticker, '' AS key_text FROM raw_profiles
    UNION ALL SELECT 'raw_prices', ticker, ({utc_date("date")})::VARCHAR FROM raw_prices
    UNION ALL SELECT 'raw_financials', ticker, {utc_date("date")} || '|' || report_period FROM raw_financials
    UNION ALL SELECT 'raw_financials_quarterly', ticker, {utc_date("date")} || '|' || report_period
        FROM raw_financials_quarterly
    UNION ALL SELECT 'stock_prices', ticker, date::VARCHAR FROM stock_prices
    UNION ALL SELECT 'financial_statements', ticker, report_date || '|' || period FROM financial_statements)
SELECT * FROM (
    SELECT *, count(*) AS row_count, count(*) > 1 AS is_duplicate,
        source_table <> 'raw_profiles' AND ticker NOT IN (SELECT ticker FROM companies) AS is_orphan
    FROM keyed WHERE ticker IS NOT NULL AND key_text IS NOT NULL GROUP BY source_table, ticker, key_text)
WHERE is_duplicate OR is_orphan"""

RECONCILE_PRICES_SQL = f"""WITH {CLEAN_PRICES},
vendor AS (SELECT * FROM clean_prices QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id DESC) = 1),
paired AS (
    SELECT ticker, date, s.date IS NOT NULL AS is_stored, v.date IS NOT NULL AS is_sent, v.close / s.close AS ratio,
        s.close > 0 AND v.close > 0 AS is_compared,
        is_compared AND abs(v.close - s.close::DOUBLE) > 0.0001 + s.close::DOUBLE / 1000000 AS is_restated
    FROM stock_prices s FULL JOIN vendor v USING (ticker, date))
SELECT ticker, count(*) FILTER (NOT is_sent) AS stored_only, count(*) FILTER (NOT is_stored) AS vendor_only,
    count(*) FILTER (is_stored AND is_sent) AS shared, count(*) FILTER (is_compared) AS compared,
    count(*) FILTER (is_restated) AS restated, min(date) FILTER (is_restated) AS first_restated,
    max(date) FILTER (is_restated) AS last_restated, median(ratio) FILTER (is_restated) AS median_ratio
FROM paired GROUP BY ticker"""

PANEL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS row_count,
    8 AS column_count, count(DISTINCT ticker) AS ticker_count, min(date) AS first_date, max(date) AS last_date
FROM stock_prices"""
    for name in TABLES["stock_prices"].names
)

PANEL_BALANCE_SQL = """
SELECT ticker, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
    max(count(*)) OVER () - count(*) AS bars_short, min(count(*)) OVER () = max(count(*)) OVER () AS is_balanced
FROM stock_prices GROUP BY ticker"""

_FILLED_COLUMNS = ",\n".join(
    f"""coalesce(last_value(p.{name} IGNORE NULLS) {OVER_TICKER},
        last_value(p.{name} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date DESC), 0) AS {name}"""
    for name in (*PRICE_COLUMNS, "volume")
)
_CAUSAL_COLUMNS = ",\n".join(
    f"coalesce(last_value(p.{name} IGNORE NULLS) {OVER_TICKER}, 0) AS {name}_causal"
    for name in ("open", "close", "volume")
)

FILL_GAPS_SQL = (
    f"SELECT ticker, date, {_FILLED_COLUMNS}, {_CAUSAL_COLUMNS} FROM stock_prices p"
)
