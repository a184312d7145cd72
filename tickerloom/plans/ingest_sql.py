"""DuckDB reference SQL for the landing and cleaning queries."""

from tickerloom.operators.assembly import STANDARD_NAMES
from tickerloom.plans.common_sql import (
    CLEAN_PRICES,
    PROFILES,
    safe_divide,
    finite_or_null,
    utc_date,
)
from tickerloom.schemas import VENDOR_COLUMNS

# Static SQL cannot check which columns exist, so override items whose preferred column is missing from current feeds.
_SOURCE_COLUMNS = {
    item: candidates[0] for item, candidates in VENDOR_COLUMNS.items()
} | {
    "accounts_receivable": "net_receivables",
    "common_stock": "0::DOUBLE",
}

CLEAN_COMPANIES = f"""{PROFILES},
clean_profiles AS (
    SELECT * REPLACE (coalesce(website, '') AS website, coalesce(description, '') AS description)
    FROM profiles WHERE ticker IS NOT NULL),
clean_companies AS (
    SELECT * EXCLUDE (row_id, run_at) FROM clean_profiles
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY row_id) = 1)"""

CLEAN_REPORTS = f"""clean_reports AS (
    SELECT row_id, run_at, feed_rank, ticker, {utc_date("date")} AS report_date, report_period AS period,
        {", ".join(f"{finite_or_null(source)} AS {item}" for item, source in _SOURCE_COLUMNS.items())}
    FROM (SELECT *, 1 AS feed_rank FROM raw_financials
        UNION ALL BY NAME SELECT *, 2 AS feed_rank FROM raw_financials_quarterly)
    WHERE ticker IS NOT NULL AND report_date IS NOT NULL)"""

ASSEMBLED_STATEMENTS = f"""cells AS (
    SELECT run_at, ticker, report_period, date, sheet, replace(lower(label), ' ', '_') AS name, amount
    FROM raw_statement_cells
    WHERE ticker IS NOT NULL AND report_period IS NOT NULL AND label IS NOT NULL AND date IS NOT NULL
        AND sheet IN ('income', 'balance', 'cashflow')
    QUALIFY row_number() OVER (PARTITION BY run_at, ticker, report_period, date, sheet, name ORDER BY row_id DESC) = 1
        AND count(DISTINCT sheet) OVER (PARTITION BY run_at, ticker, report_period) = 3),
named_cells AS (
    SELECT *, name || CASE
            WHEN sheet = 'cashflow' THEN if(other_sheets = 1, '_cf', '')
            WHEN other_sheets = 2 THEN if(sheet = 'income', '_inc', '_bal')
            ELSE '' END AS column_name
    FROM (SELECT *, count(DISTINCT nullif(sheet, 'cashflow'))
        OVER (PARTITION BY run_at, ticker, report_period, name) AS other_sheets FROM cells)),
assembled AS (
    SELECT run_at, ticker, report_period, date,
        {", ".join(f"max({finite_or_null('amount')}) FILTER (column_name = '{n}') AS {n}" for n in STANDARD_NAMES)}
    FROM named_cells GROUP BY ALL HAVING bool_or(sheet = 'income'))"""

CLEAN_COMPANIES_SQL = f"WITH {CLEAN_COMPANIES} SELECT * FROM clean_companies"

CLEAN_PRICES_SQL = f"WITH {CLEAN_PRICES} SELECT * EXCLUDE (run_at) FROM clean_prices"

CLEAN_STATEMENTS_SQL = f"""WITH {CLEAN_REPORTS}
SELECT * EXCLUDE (row_id, run_at, feed_rank, interest_expense),
    total_assets - current_assets AS non_current_assets,
    {safe_divide("current_assets", "current_liabilities")} AS current_ratio,
    {safe_divide("current_assets - inventory", "current_liabilities")} AS quick_ratio,
    {safe_divide("cash_and_equivalents", "current_liabilities")} AS cash_ratio,
    {safe_divide("total_liabilities", "total_equity")} AS debt_to_equity,
    {safe_divide("total_liabilities", "total_assets")} AS debt_ratio,
    {safe_divide("operating_income_ebit", "interest_expense")} AS interest_coverage_ratio,
    {safe_divide("net_income", "total_assets")} AS roa,
    {safe_divide("net_income", "total_equity")} AS roe,
    {safe_divide("gross_profit", "revenue")} AS gross_margin,
    {safe_divide("net_income", "revenue")} AS net_margin,
    {safe_divide("revenue", "total_assets")} AS asset_turnover,
    {safe_divide("cogs", "inventory")} AS inventory_turnover,
    {safe_divide("revenue", "accounts_receivable")} AS receivables_turnover
FROM clean_reports"""

ASSEMBLE_STATEMENTS_SQL = f"WITH {ASSEMBLED_STATEMENTS} SELECT * FROM assembled"

LAND_VENDOR_FEEDS_SQL = f"""WITH {PROFILES}, {ASSEMBLED_STATEMENTS},
records AS (
    SELECT run_at, 'raw_companies.csv' AS file_name, ticker FROM profiles
    UNION ALL SELECT run_at, 'raw_prices.csv', ticker
        FROM (SELECT DISTINCT row_id, run_at, ticker FROM raw_prices WHERE isfinite(close))
    UNION ALL SELECT run_at, 'raw_financials.csv', ticker FROM assembled WHERE report_period = 'FY'
    UNION ALL SELECT run_at, 'raw_financials_quarterly.csv', ticker FROM assembled WHERE report_period = 'Q')
SELECT *, count(*) AS record_count FROM records
WHERE ticker IN (SELECT ticker FROM tracked_tickers) GROUP BY ALL"""
