"""DuckDB reference SQL for the dashboard queries."""

from tickerloom.operators.fundamentals import HEADLINE_METRICS
from tickerloom.plans.common_sql import safe_divide, rounded_divide, ticks


def _percent_change(new: str, old: str) -> str:
    return f"100 * {safe_divide(f'{new} - {old}', f'abs({old})')}"


def recent_closes(prices_table: str) -> str:
    """Build CTEs of non-null closes (latest first) and moving averages for tickers with more than five closes."""
    return f"""closes AS (
    SELECT ticker, count(*) AS n, max(date) AS date, arg_max(close, date) AS close,
        list({ticks("close")} ORDER BY date DESC) AS t
    FROM {prices_table} WHERE close IS NOT NULL GROUP BY ticker HAVING count(*) > 5),
averages AS (
    SELECT *, if(n >= 20, list_sum(t[:20]), NULL) AS s20, if(n >= 50, list_sum(t[:50]), NULL) AS s50,
        s20 / 200000 AS ma20, s50 / 500000 AS ma50,
        CASE WHEN n < 50 THEN NULL WHEN 20 * t[1] > s20 AND 50 * t[1] > s50 THEN 'bullish'
            WHEN 20 * t[1] > s20 OR 50 * t[1] > s50 THEN 'mixed' ELSE 'bearish' END AS ma_signal
    FROM closes)"""


def trailing_change(lag: int) -> str:
    """Return SQL for the percent change over ``lag`` bars, using the CTEs from ``recent_closes``."""
    base = f"t[least(n, {lag + 1})]"
    return f"if({base} > 0, {_percent_change('t[1]', base)}, NULL)"


_REPORTS = f"""reports AS (
    SELECT *, {safe_divide("net_income", "revenue")} AS net_margin, {safe_divide("net_income", "total_equity")} AS roe,
        {safe_divide("total_liabilities", "total_equity")} AS debt_to_equity,
        {safe_divide("current_assets", "current_liabilities")} AS current_ratio
    FROM financial_statements WHERE revenue <> 0)"""

_LATEST = f"""{_REPORTS},
latest AS (
    SELECT ticker, name, sector, max(report_date) AS report_date,
        {", ".join(f"arg_max({m}, report_date) AS {m}" for m in (*HEADLINE_METRICS, "roe", "debt_to_equity"))}
    FROM reports LEFT JOIN companies USING (ticker) WHERE period = 'FY' GROUP BY ticker, name, sector)"""

_GROWTH_COLUMNS = ", ".join(
    f"{_percent_change(metric, f'lag({metric}) OVER w')} AS {metric}_pct"
    for metric in (
        "revenue",
        "net_income",
        "net_margin",
        "roe",
        "debt_to_equity",
        "current_ratio",
    )
)

_GROWTH = f"""{_REPORTS},
growth AS (
    SELECT *, lag(report_date) OVER w AS prior_date, lead(report_date) OVER w IS NULL AS is_latest,
        {_GROWTH_COLUMNS}
    FROM reports WINDOW w AS (PARTITION BY ticker, period ORDER BY report_date))"""

LATEST_KNOWN_VALUES_SQL = f"WITH {_LATEST} SELECT * FROM latest"

METRIC_LEADERS_SQL = f"""WITH {_LATEST}
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY amount DESC, ticker))::INT AS rank,
    ticker, name, amount
FROM (UNPIVOT latest ON {", ".join(HEADLINE_METRICS)} INTO NAME metric VALUE amount)
WHERE amount <> 0 QUALIFY rank <= 5"""

SECTOR_SHARE_SQL = f"""WITH {_LATEST}
SELECT metric, sector, sum(x)::DECIMAL(30, 2) AS amount,
    100 * {safe_divide("sum(x)", "sum(sum(x)) OVER (PARTITION BY metric)")} AS share_pct
FROM (UNPIVOT latest ON revenue, total_assets, net_income INTO NAME metric VALUE x)
WHERE sector IS NOT NULL GROUP BY metric, sector HAVING sum(x) <> 0"""

FUNDAMENTAL_STANDOUTS_SQL = f"""WITH {_LATEST},
candidates AS (
    SELECT 'highest_margin' AS kind, ticker, {safe_divide("net_income", "revenue")} AS ratio FROM latest
    UNION ALL SELECT 'lowest_margin', ticker, {safe_divide("net_income", "revenue")} FROM latest
    UNION ALL SELECT 'highest_roe', ticker, roe FROM latest
    UNION ALL SELECT 'highest_debt_to_equity', ticker, debt_to_equity FROM latest
        WHERE (SELECT count(roe) FROM latest) > 0)
SELECT * FROM candidates WHERE ratio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY if(kind = 'lowest_margin', ratio, -ratio), ticker) = 1"""

TRAILING_12M_RETURNS_SQL = f"""WITH spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
        arg_min_null(close, date) AS first_close, arg_max_null(close, date) AS last_close
    FROM stock_prices
    WHERE date >= (SELECT max(date) - INTERVAL 12 MONTH FROM stock_prices)
        AND ticker IN (SELECT ticker FROM financial_statements WHERE period = 'FY' AND revenue <> 0)
    GROUP BY ticker HAVING count(*) >= 2 AND first_close > 0 AND last_close IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY return_pct DESC, ticker) = 1 AS is_best,
    row_number() OVER (ORDER BY return_pct, ticker) = 1 AS is_worst
FROM (SELECT *, {_percent_change("last_close", "first_close")} AS return_pct FROM spans)"""

PERIOD_GROWTH_SQL = f"""WITH {_GROWTH}
SELECT ticker, period, report_date, prior_date, is_latest, COLUMNS('_pct$') FROM growth"""

TRAILING_CHANGES_SQL = f"""WITH {recent_closes("stock_prices")}
SELECT ticker, date, close, {trailing_change(1)} AS change_1d_pct, {trailing_change(20)} AS change_1m_pct,
    {trailing_change(62)} AS change_3m_pct, {trailing_change(251)} AS change_12m_pct
FROM closes"""

PRICE_SIGNALS_SQL = f"""WITH {recent_closes("stock_prices")},
bands AS (
    SELECT *, 20 * t[1] - s20 AS distance,
        list_sum(list_transform(t[:20], lambda x: (20 * x - s20) * (20 * x - s20))) AS squares
    FROM averages),
signals AS (
    SELECT ticker, date, close, ma20, ma50, 100 * ({safe_divide("20 * t[1]", "s20")} - 1) AS gap20_pct,
        100 * ({safe_divide("50 * t[1]", "s50")} - 1) AS gap50_pct, ma_signal,
        CASE WHEN 50 * s20 > 20 * s50 THEN 'golden' WHEN 50 * s20 < 20 * s50 THEN 'death' END AS cross_signal,
        if(squares = 0, 50, 50 + 25 * distance / sqrt(squares / 20)) AS band_pct,
        CASE WHEN 125 * distance * distance < 9 * squares THEN 'neutral' WHEN distance >= 0 THEN 'bullish'
            WHEN distance < 0 THEN 'bearish' END AS band_signal
    FROM bands)
SELECT *,
    len(list_filter([ma_signal, cross_signal, band_signal], lambda s: s IN ('bullish', 'golden')))::INT
        AS bullish_count,
    len(list_filter([ma_signal, cross_signal, band_signal], lambda s: s IN ('bearish', 'death')))::INT
        AS bearish_count,
    bullish_count > 0 AND bearish_count > 0 AS has_conflict
FROM signals"""

COMPANY_BRIEFS_SQL = f"""WITH {_GROWTH},
briefs AS (
    SELECT ticker, period, report_date, revenue, net_income, coalesce(net_margin, 0) AS net_margin,
        coalesce(roe, 0) AS roe, coalesce(debt_to_equity, 0) AS debt_to_equity,
        coalesce(current_ratio, 0) AS liquidity, revenue_pct, net_income_pct, c[1] AS last_close,
        {_percent_change("c[1]", "c[least(len(c), 21)]")} AS close_1m_pct
    FROM growth LEFT JOIN (
        SELECT ticker, list(close ORDER BY date DESC) AS c FROM stock_prices WHERE close IS NOT NULL GROUP BY ticker
    ) USING (ticker)
    WHERE is_latest)
SELECT ticker, period, if(known, name, ticker) AS name, if(known, sector, 'Unknown') AS sector,
    report_date IS NOT NULL AS has_data, briefs.* EXCLUDE (ticker, period, liquidity),
    if(is_bank, NULL, liquidity) AS current_ratio
FROM (SELECT DISTINCT ticker, is_bank, unnest(['FY', 'Q']) AS period FROM tracked_tickers)
LEFT JOIN (SELECT *, true AS known FROM companies) USING (ticker)
LEFT JOIN briefs USING (ticker, period)"""

FORMATTED_FUNDAMENTALS_SQL = f"""WITH figures AS (
    SELECT *, lag(x) OVER (PARTITION BY ticker, period, metric ORDER BY report_date) AS earlier
    FROM (
        SELECT ticker, report_date, period, unnest(['revenue', 'net_income', 'total_assets']) AS metric,
            unnest(['Revenue', 'Net Income', 'Total Assets']) AS label,
            unnest([revenue, net_income, total_assets]) AS x
        FROM financial_statements))
SELECT ticker, report_date, period, metric, label,
    coalesce(if(x < 0, '-', '') || CASE
        WHEN abs(x) >= 1000000000000 THEN {rounded_divide("abs(x)", "1000000000000", 30, 1)} || 'T'
        WHEN abs(x) >= 1000000000 THEN {rounded_divide("abs(x)", "1000000000", 30, 1)} || 'B'
        WHEN abs(x) >= 1000000 THEN {rounded_divide("abs(x)", "1000000", 30, 1)} || 'M'
        WHEN abs(x) >= 1000 THEN {rounded_divide("abs(x)", "1000", 30, 1)} || 'K'
        ELSE round(abs(x))::VARCHAR END, 'N/A') AS amount_text,
    coalesce(if(x < earlier, '-', '+') || {rounded_divide("100 * abs(x - earlier)", "abs(earlier)", 30, 1)} || '%', '')
        AS change_text
FROM figures"""
