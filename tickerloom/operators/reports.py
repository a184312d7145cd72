"""The eight standard reports and two lookup queries over the stored tables.

Reports use ratios at their stored scale of four decimals. Ties are always broken by ascending ticker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    row_number,
    stddev_pop,
    stddev_samp,
)
from pyspark.sql.types import DecimalType

from tickerloom.functions.formatting import format_thousands
from tickerloom.functions.numeric import TICKS_PER_UNIT, rounded_quotient, to_ticks
from tickerloom.functions.windows import date_desc_window
from tickerloom.operators.keys import last_per_key
from tickerloom.operators.ratios import stored_ratio
from tickerloom.operators.series import get_latest_rows, filter_latest_date
from tickerloom.schemas import ANNUAL, COMPANY_KEY, LINE_ITEMS, STATEMENT_KEY

PERCENT = DecimalType(12, 2)


def get_latest_annual_reports(
    statements: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Select ``columns`` from each ticker's latest annual report among those matching ``condition``."""
    annual = statements.filter((col("period") == ANNUAL) & condition)
    return last_per_key(
        annual.select("ticker", "report_date", *columns), COMPANY_KEY, "report_date"
    )


def _ratio_percent(name: str) -> Column:
    return (stored_ratio(name) * 100).cast(PERCENT).alias(f"{name}_percent")


def top_revenue(
    statements: DataFrame, companies: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top companies by latest positive annual revenue, with amounts formatted for display."""
    latest = get_latest_annual_reports(
        statements, col("revenue") > 0, "revenue", "net_income"
    )
    top_companies = (
        latest.join(companies, "ticker").orderBy(desc("revenue"), "ticker").limit(count)
    )
    formatted_amounts = (
        format_thousands(col(name)).alias(name) for name in ("revenue", "net_income")
    )
    return top_companies.select(
        "ticker", "name", "sector", "report_date", *formatted_amounts
    )


def top_net_margin(
    statements: DataFrame, companies: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top companies by net margin in their latest year with positive revenue."""
    return (
        get_latest_annual_reports(
            statements, col("revenue") > 0, "revenue", "net_income", "gross_profit"
        )
        .join(companies, "ticker")
        .select(
            "ticker",
            "name",
            "report_date",
            _ratio_percent("net_margin"),
            _ratio_percent("gross_margin"),
        )
        .orderBy(desc("net_margin_percent"), "ticker")
        .limit(count)
    )


def high_leverage(
    statements: DataFrame, companies: DataFrame, threshold: float = 2
) -> DataFrame:
    """Return companies whose latest known debt-to-equity exceeds ``threshold``, with liquidity and coverage ratios."""
    ratios = ["debt_to_equity", "current_ratio", "interest_coverage_ratio"]
    with_ratios = statements.withColumns({name: stored_ratio(name) for name in ratios})
    return (
        get_latest_annual_reports(
            with_ratios, col("debt_to_equity").isNotNull(), *ratios
        )
        .filter(col("debt_to_equity") > threshold)
        .join(companies, "ticker")
        .select("ticker", "name", "industry", *ratios, "report_date")
        .orderBy(desc("debt_to_equity"), "ticker")
    )


def top_roe(statements: DataFrame, companies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top companies by latest known return on equity, along with their return on assets."""
    has_roe = stored_ratio("roe").isNotNull()
    return (
        get_latest_annual_reports(
            statements, has_roe, "net_income", "total_equity", "total_assets"
        )
        .join(companies, "ticker")
        .select(
            "ticker",
            "name",
            "report_date",
            _ratio_percent("roe"),
            _ratio_percent("roa"),
        )
        .orderBy(desc("roe_percent"), "ticker")
        .limit(count)
    )


def sector_profitability(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute unweighted mean net margin and ROE per sector, using each company's latest year with positive revenue."""
    ratios = ["net_margin", "roe"]
    means = (
        rounded_quotient(F.sum(name) * 100, F.count(name), PERCENT).alias(
            f"avg_{name}_percent"
        )
        for name in ratios
    )
    return (
        get_latest_annual_reports(
            statements, col("revenue") > 0, "revenue", "net_income", "total_equity"
        )
        .withColumns({name: stored_ratio(name) for name in ratios})
        .join(companies, "ticker")
        .groupBy("sector")
        .agg(
            F.count("*").alias("company_count"),
            *means,
            F.max("report_date").alias("latest_report_date"),
        )
        .orderBy(desc("avg_net_margin_percent"), "sector")
    )


def pe_ratio(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute P/E ratios from the latest date's closes and the latest annual EPS, sorted ascending."""
    ratio = rounded_quotient(col("close"), col("basic_eps"), DecimalType(20, 2))
    return (
        filter_latest_date(prices)
        .join(get_latest_annual_reports(statements, lit(True), "basic_eps"), "ticker")
        .select(
            "ticker",
            col("close").alias("latest_price"),
            "basic_eps",
            ratio.alias("pe_ratio"),
        )
        .orderBy("pe_ratio", "ticker")
    )


def price_volatility(prices: DataFrame, sample: bool = False) -> DataFrame:
    """Compute mean, population (or sample) standard deviation and range of closes per ticker, most volatile first."""
    price_type = DecimalType(15, 2)
    stddev_ticks = (stddev_samp if sample else stddev_pop)(to_ticks(col("close")))
    # Remove floating-point noise first so that a standard deviation of exactly half a cent rounds up.
    stddev_price = stddev_ticks.cast(DecimalType(22, 6)) / TICKS_PER_UNIT
    return (
        prices.groupBy("ticker")
        .agg(
            rounded_quotient(F.sum("close"), F.count("close"), price_type).alias(
                "avg_price"
            ),
            stddev_price.try_cast(price_type).alias("price_volatility"),
            F.min("close").alias("min_price_period"),
            F.max("close").alias("max_price_period"),
        )
        .orderBy(desc("price_volatility"), "ticker")
    )


def recent_moving_average(
    prices: DataFrame, length: int = 30, days: int = 100
) -> DataFrame:
    """Compute the moving average of the close for each ticker's latest ``days`` rows, allowing partial windows."""
    window_spec = date_desc_window().rowsBetween(Window.currentRow, length - 1)
    return (
        get_latest_rows(prices.select("ticker", "date", "close"), days + length - 1)
        .withColumn("mean_ticks", avg(to_ticks(col("close"))).over(window_spec))
        .filter(col("recency") <= days)
        .select(
            "ticker",
            "date",
            "close",
            (col("mean_ticks") / TICKS_PER_UNIT).alias(f"ma_{length}"),
        )
        .orderBy("ticker", desc("date"))
    )


def statement_history(statements: DataFrame) -> DataFrame:
    """Return all statements with a per-ticker ``recency`` rank, where 1 is the latest."""
    recency = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("report_date"), "period")
    )
    return statements.select(*STATEMENT_KEY, recency.alias("recency"), *LINE_ITEMS)
