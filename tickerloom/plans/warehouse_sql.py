"""DuckDB SQL equivalents of the warehouse job results."""

from tickerloom.plans.common_sql import CLEAN_PRICES, to_decimal
from tickerloom.plans.ingest_sql import CLEAN_COMPANIES, CLEAN_REPORTS
from tickerloom.schemas import LINE_ITEMS, PRICE_COLUMNS

MERGED_COMPANIES = f"""{CLEAN_COMPANIES},
runs AS (
    SELECT * FROM clean_profiles QUALIFY row_number() OVER (PARTITION BY ticker, run_at ORDER BY row_id) = 1),
first_known AS (
    SELECT * FROM companies
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_id, run_at) FROM runs ANTI JOIN companies USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_at) = 1),
last_run AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_at DESC) = 1),
merged_companies AS (
    SELECT ticker, if(l.run_at IS NULL, f.name, l.name) AS name, f.sector, f.industry, f.country, f.website,
        if(l.run_at IS NULL, f.description, l.description) AS description, f.currency,
        coalesce(l.run_at, f.last_updated) AS last_updated
    FROM first_known f LEFT JOIN last_run l USING (ticker))"""

NEW_BARS = f"""{CLEAN_PRICES},
first_bars AS (
    SELECT * FROM clean_prices QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id) = 1),
new_bars AS (
    SELECT ticker, date, {", ".join(f"{to_decimal(name, 'DECIMAL(15, 4)')} AS {name}" for name in PRICE_COLUMNS)},
        volume, row_id, run_at
    FROM first_bars ANTI JOIN stock_prices USING (ticker, date))"""

LATEST_REPORTS = f"""{CLEAN_REPORTS},
last_reports AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, report_date, period) AS deliveries
    FROM clean_reports WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, report_date, period ORDER BY row_id DESC, feed_rank DESC) = 1)"""


def merged_tables(condition: str = "true") -> str:
    """Build CTEs for the three merged tables, accepting only incoming facts that satisfy ``condition``."""
    item_casts = ", ".join(
        f"{to_decimal(item, dtype.simpleString())} AS {item}"
        for item, dtype in LINE_ITEMS.items()
    )
    return f"""{MERGED_COMPANIES}, {NEW_BARS}, {LATEST_REPORTS},
merged_prices AS (
    SELECT * FROM stock_prices UNION ALL SELECT * EXCLUDE (row_id, run_at) FROM new_bars WHERE {condition}),
accepted_reports AS (SELECT ticker, report_date, period, {item_casts} FROM last_reports WHERE {condition}),
merged_statements AS (
    SELECT * FROM financial_statements ANTI JOIN accepted_reports USING (ticker, report_date, period)
    UNION ALL SELECT * FROM accepted_reports)"""


def control_totals(
    companies_sql: str, prices_table: str, statements_table: str, join_type: str
) -> str:
    """Build a query joining ``companies_sql`` to per-ticker row counts and sums from the fact tables."""
    return f"""SELECT * REPLACE (coalesce(bar_count, 0) AS bar_count, coalesce(report_count, 0) AS report_count)
FROM ({companies_sql})
{join_type} JOIN (SELECT ticker, count(*) AS bar_count, max(date) AS last_date, sum(close)::DECIMAL(25, 4) AS close_sum
    FROM {prices_table} GROUP BY ticker) USING (ticker)
{join_type} JOIN (SELECT ticker, count(*) AS report_count, sum(revenue)::DECIMAL(30, 2) AS revenue_sum
    FROM {statements_table} GROUP BY ticker) USING (ticker)"""


HAS_COMPANY = "ticker IN (SELECT ticker FROM merged_companies)"

_STORED_KEYS = """stored_keys AS (
    SELECT 'companies' AS table_name, ticker, '' AS rest FROM companies
    UNION ALL SELECT 'stock_prices', ticker, date::VARCHAR FROM stock_prices
    UNION ALL SELECT 'financial_statements', ticker, report_date || period FROM financial_statements)"""

UPSERT_COMPANIES_SQL = f"WITH {MERGED_COMPANIES} SELECT * FROM merged_companies"

APPEND_NEW_PRICES_SQL = f"WITH {merged_tables()} SELECT * FROM merged_prices"

UPSERT_STATEMENTS_SQL = f"WITH {merged_tables()} SELECT * FROM merged_statements"

LOAD_WAREHOUSE_SQL = f"""WITH {merged_tables()}, {_STORED_KEYS},
incoming_keys AS (
    SELECT 'companies' AS table_name, ticker, '' AS rest FROM clean_companies
    UNION ALL SELECT 'stock_prices', ticker, date::VARCHAR FROM first_bars
    UNION ALL SELECT 'financial_statements', ticker, report_date || period FROM last_reports)
SELECT table_name, ticker, count(was_stored) AS rows_before,
    count(*) FILTER (accepted AND was_stored IS NULL) AS inserted,
    count(*) FILTER (accepted AND was_stored) AS "matched",
    count(*) FILTER (NOT accepted) AS rejected,
    count(*) FILTER (accepted OR was_stored) AS rows_after
FROM (SELECT *, true AS was_stored FROM stored_keys)
FULL JOIN (SELECT *, {HAS_COMPANY} AS accepted FROM incoming_keys) USING (table_name, ticker, rest)
GROUP BY ALL"""

RETIRE_TICKERS_SQL = f"""WITH {_STORED_KEYS}
SELECT table_name, ticker, count(*) AS rows_before,
    if(ticker IN (SELECT ticker FROM companies JOIN tracked_tickers USING (ticker)), count(*), 0) AS rows_after
FROM stored_keys GROUP BY table_name, ticker"""

CSV_ROUND_TRIP_SQL = control_totals(
    r"""SELECT ticker, nullif(COLUMNS(* EXCLUDE (ticker, last_updated)), '') AS "\0" FROM companies""",
    "stock_prices",
    "financial_statements",
    "LEFT",
)

DATABASE_MIRROR_SQL = """
SELECT 'stock_prices' AS table_name, ticker, count(*) AS row_count, min(date) AS first_date,
    max(date) AS last_date, sum(close)::DECIMAL(32, 4) AS amount_sum, NULL AS name, NULL AS description
FROM stock_prices GROUP BY ticker
UNION ALL
SELECT 'financial_statements', ticker, count(*), min(report_date), max(report_date),
    sum(revenue)::DECIMAL(32, 4), NULL, NULL
FROM financial_statements GROUP BY ticker
UNION ALL
SELECT 'companies', ticker, 1, NULL, NULL, NULL, name, description FROM companies"""
