"""DuckDB reference queries for the streaming jobs' results after all feed files are processed."""

from tickerloom.plans.common_sql import safe_divide, to_decimal
from tickerloom.plans.dashboards_sql import recent_closes, trailing_change
from tickerloom.plans.warehouse_sql import (
    LATEST_REPORTS,
    NEW_BARS,
    control_totals,
    merged_tables,
)

_COMPANIES = "SELECT ticker, name, sector, last_updated FROM merged_companies"

INCREMENTAL_REFRESH_SQL = f"""WITH {merged_tables()}
{control_totals(_COMPANIES, "merged_prices", "merged_statements", "FULL")}"""

STREAM_PRICE_MERGE_SQL = f"WITH {NEW_BARS} SELECT * FROM new_bars"

STREAM_STATEMENT_UPSERTS_SQL = f"""WITH {LATEST_REPORTS}
SELECT r.ticker, r.report_date, r.period, row_id, deliveries, f.ticker IS NOT NULL AS was_stored,
    {to_decimal("r.revenue", "DECIMAL(20, 2)")} AS revenue, {to_decimal("r.net_income", "DECIMAL(20, 2)")} AS net_income,
    {to_decimal("r.total_equity", "DECIMAL(20, 2)")} AS total_equity,
    {safe_divide("r.net_income", "r.revenue")} AS net_margin, {safe_divide("r.net_income", "r.total_equity")} AS roe
FROM last_reports r LEFT JOIN financial_statements f USING (ticker, report_date, period)"""

STREAM_PRICE_FACTS_SQL = f"""WITH {merged_tables()}, {recent_closes("merged_prices")}
SELECT ticker, n AS bar_count, date, close, {trailing_change(1)} AS change_1d_pct, ma20, ma50, ma_signal
FROM averages"""
