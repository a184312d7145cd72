"""DuckDB SQL equivalents of the nightly job results."""

import re

from tickerloom.plans.common_sql import safe_divide, utc_date
from tickerloom.plans.ingest_sql import (
    ASSEMBLED_STATEMENTS,
    CLEAN_COMPANIES,
    CLEAN_REPORTS,
)
from tickerloom.plans.reports_sql import EXPORT_REPORTS_SQL
from tickerloom.plans.warehouse_sql import HAS_COMPANY, NEW_BARS, merged_tables

REFRESH_DASHBOARD_DATA_SQL = f"""WITH {CLEAN_COMPANIES}, {NEW_BARS}, {CLEAN_REPORTS}, {ASSEMBLED_STATEMENTS},
reports AS (
    SELECT * FROM (
        SELECT * FROM clean_reports
        UNION ALL BY NAME
        SELECT run_at, 0 AS feed_rank, date, ticker, {utc_date("date")} AS report_date, report_period AS period,
            total_revenue AS revenue, net_income
        FROM assembled)
    WHERE report_date IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, period, report_date ORDER BY run_at DESC, feed_rank DESC, row_id DESC, date DESC) = 1)
SELECT ticker, if(known, name, ticker) AS name, if(known, sector, 'Unknown') AS sector,
    coalesce(bars, 0) AS bar_count, last_date, last_close, coalesce(filed, 0) AS report_count,
    report_date AS fy_date, revenue, {safe_divide("net_income", "revenue")} AS net_margin
FROM (SELECT DISTINCT ticker FROM tracked_tickers)
LEFT JOIN (SELECT *, true AS known FROM clean_companies) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS bars, max(date) AS last_date, arg_max(close, date) AS last_close
    FROM first_bars GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS filed FROM reports GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT * FROM reports WHERE period = 'FY' AND revenue <> 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) = 1) USING (ticker)"""

_MERGED = {
    "companies": "merged_companies",
    "stock_prices": "merged_prices",
    "financial_statements": "merged_statements",
}
_EXPORTS_OF_MERGED = re.sub(
    "|".join(_MERGED), lambda match: _MERGED[match[0]], EXPORT_REPORTS_SQL
)

SYNC_AND_EXPORT_SQL = f"WITH {merged_tables(HAS_COMPANY)}\n{_EXPORTS_OF_MERGED}"
