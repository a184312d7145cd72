"""DuckDB SQL equivalents of the reports and lookups."""

from tickerloom.operators.ratios import RATIOS
from tickerloom.plans.common_sql import trailing_window, rounded_divide, ticks


def _latest_annual_reports(condition: str) -> str:
    return f"""(SELECT * FROM financial_statements WHERE period = 'FY' AND {condition}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) = 1) f"""


def _percent(numerator: str, denominator: str) -> str:
    return f"(100 * {rounded_divide(numerator, denominator)})::DECIMAL(12, 2)"


TOP_REVENUE_SQL = f"""
SELECT ticker, name, sector, report_date, format('{{:,}}', round(f.revenue)::BIGINT) AS revenue,
    format('{{:,}}', round(f.net_income)::BIGINT) AS net_income
FROM {_latest_annual_reports("revenue > 0")} JOIN companies USING (ticker)
ORDER BY f.revenue DESC, ticker LIMIT 10"""

TOP_NET_MARGIN_SQL = f"""
SELECT ticker, name, report_date, {_percent("net_income", "revenue")} AS net_margin_percent,
    {_percent("gross_profit", "revenue")} AS gross_margin_percent
FROM {_latest_annual_reports("revenue > 0")} JOIN companies USING (ticker)
ORDER BY net_margin_percent DESC NULLS LAST, ticker LIMIT 10"""

HIGH_LEVERAGE_SQL = f"""
SELECT ticker, name, industry, {rounded_divide("total_liabilities", "total_equity")} AS debt_to_equity,
    {rounded_divide("current_assets", "current_liabilities")} AS current_ratio,
    {rounded_divide("operating_income_ebit", "interest_expense")} AS interest_coverage_ratio, report_date
FROM {_latest_annual_reports(rounded_divide("total_liabilities", "total_equity") + " IS NOT NULL")} JOIN companies USING (ticker)
WHERE debt_to_equity > 2 ORDER BY debt_to_equity DESC, ticker"""

TOP_ROE_SQL = f"""
SELECT ticker, name, report_date, {_percent("net_income", "total_equity")} AS roe_percent,
    {_percent("net_income", "total_assets")} AS roa_percent
FROM {_latest_annual_reports(rounded_divide("net_income", "total_equity") + " IS NOT NULL")} JOIN companies USING (ticker)
ORDER BY roe_percent DESC, ticker LIMIT 10"""

SECTOR_PROFITABILITY_SQL = f"""
SELECT sector, count(*) AS company_count,
    {rounded_divide("100 * sum(margin)", "count(margin)", 12, 2)} AS avg_net_margin_percent,
    {rounded_divide("100 * sum(roe)", "count(roe)", 12, 2)} AS avg_roe_percent, max(report_date) AS latest_report_date
FROM (SELECT *, {rounded_divide("net_income", "revenue")} AS margin, {rounded_divide("net_income", "total_equity")} AS roe
    FROM {_latest_annual_reports("revenue > 0")} JOIN companies USING (ticker))
GROUP BY sector ORDER BY avg_net_margin_percent DESC NULLS LAST, sector NULLS FIRST"""

PE_RATIO_SQL = f"""
SELECT ticker, close AS latest_price, basic_eps, {rounded_divide("close", "basic_eps", 20, 2)} AS pe_ratio
FROM stock_prices JOIN {_latest_annual_reports("true")} USING (ticker)
WHERE date = (SELECT max(date) FROM stock_prices) ORDER BY pe_ratio NULLS FIRST, ticker"""

PRICE_VOLATILITY_SQL = f"""
SELECT ticker, {rounded_divide("sum(close)", "count(close)", 15, 2)} AS avg_price,
    (floor(sqrt(count(t) * sum(t * t) - sum(t) * sum(t)) / count(t) / 100 + 0.5) / 100)::DECIMAL(15, 2)
        AS price_volatility,
    min(close) AS min_price_period, max(close) AS max_price_period
FROM (SELECT *, {ticks("close")} AS t FROM stock_prices)
GROUP BY ticker ORDER BY price_volatility DESC NULLS LAST, ticker"""

MOVING_AVERAGE_30_SQL = f"""
SELECT ticker, date, close, avg(close) {trailing_window(30)} AS ma_30 FROM stock_prices
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 100 ORDER BY ticker, date DESC"""

RECENT_PRICES_SQL = """
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INT AS recency
FROM stock_prices SEMI JOIN tracked_tickers USING (ticker) QUALIFY recency <= 100"""

STATEMENT_HISTORY_SQL = """
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC, period))::INT AS recency
FROM financial_statements SEMI JOIN tracked_tickers USING (ticker)"""

STATEMENT_RATIOS_SQL = f"""
SELECT ticker, report_date, period, total_assets - current_assets AS non_current_assets,
    {", ".join(f"{rounded_divide(*operands)} AS {name}" for name, operands in RATIOS.items())}
FROM financial_statements"""

LATEST_CROSS_SECTION_SQL = """
SELECT p.*, name, sector FROM stock_prices p LEFT JOIN companies USING (ticker)
WHERE date = (SELECT max(date) FROM stock_prices)"""

_EXPORTS = {
    "top_revenue": (TOP_REVENUE_SQL, "ticker"),
    "top_net_margin": (TOP_NET_MARGIN_SQL, "ticker"),
    "high_leverage": (HIGH_LEVERAGE_SQL, "ticker"),
    "top_roe": (TOP_ROE_SQL, "ticker"),
    "sector_profitability": (SECTOR_PROFITABILITY_SQL, "sector"),
    "pe_ratio": (PE_RATIO_SQL, "ticker"),
    "price_volatility": (PRICE_VOLATILITY_SQL, "ticker"),
    "moving_average_30": (MOVING_AVERAGE_30_SQL, "ticker"),
}

EXPORT_REPORTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, 'result{index}' AS file_name, count(*) AS row_count,
    arg_min_null({key}, line) AS first_key, arg_max_null({key}, line) AS last_key
FROM (SELECT *, row_number() OVER () AS line FROM ({sql}))"""
    for index, (name, (sql, key)) in enumerate(_EXPORTS.items(), start=1)
)
