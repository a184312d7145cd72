"""Financial statement metrics for the market dashboard and company summaries."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tickerloom.functions.formatting import (
    compact,
    exact_change,
    format_metric_label,
    format_nullable,
)
from tickerloom.functions.numeric import percent_change
from tickerloom.operators.ranking import highest, lowest
from tickerloom.operators.ratios import unrounded_ratio
from tickerloom.schemas import ANNUAL, QUARTERLY, STATEMENT_KEY

# Metrics used by the market dashboard for company rankings and for sector breakdowns.
HEADLINE_METRICS = [
    "revenue",
    "net_income",
    "total_assets",
    "total_equity",
    "total_liabilities",
    "cash_and_equivalents",
    "gross_profit",
    "operating_income_ebit",
]
SECTOR_METRICS = ["revenue", "total_assets", "net_income"]

BRIEF_RATIOS = ["net_margin", "roe", "debt_to_equity", "current_ratio"]
GROWTH_METRICS = ["revenue", "net_income", *BRIEF_RATIOS]


def _report_date_window() -> WindowSpec:
    return Window.partitionBy("ticker", "period").orderBy("report_date")


def annual_with_revenue(statements: DataFrame) -> DataFrame:
    """Return the annual reports with non-null, non-zero revenue."""
    return statements.filter((col("period") == ANNUAL) & (col("revenue") != 0))


def latest_non_null_values(statements: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null annual value of every headline metric, ROE and debt to equity.

    A metric missing from the latest report falls back to an earlier year, so a row may mix years.
    """
    ratios = ["roe", "debt_to_equity"]
    annual = annual_with_revenue(statements).withColumns(
        {name: unrounded_ratio(name) for name in ratios}
    )
    latest_exprs = (
        expr(f"max_by({name}, if({name} IS NULL, NULL, report_date)) AS {name}")
        for name in [*HEADLINE_METRICS, *ratios]
    )
    return annual.groupBy("ticker").agg(
        F.max("report_date").alias("report_date"), *latest_exprs
    )


def with_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join company name and sector on ticker. Both are null for unmatched tickers."""
    other_columns = [name for name in df.columns if name != "ticker"]
    joined = df.join(companies.select("ticker", "name", "sector"), "ticker", "left")
    return joined.select("ticker", "name", "sector", *other_columns)


def tracked_companies(tracked: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per tracked ticker. Without a company, name defaults to the ticker and sector to 'Unknown'."""
    company_lookup = companies.selectExpr(
        "ticker", "name", "sector", "true AS is_known"
    )
    return (
        tracked.distinct()
        .join(company_lookup, "ticker", "left")
        .selectExpr(
            "ticker",
            "if(is_known, name, ticker) AS name",
            "if(is_known, sector, 'Unknown') AS sector",
            "is_bank",
        )
    )


def top_companies_by_metric(latest_metrics: DataFrame, count: int = 5) -> DataFrame:
    """Return the top companies per headline metric, given ``latest_non_null_values`` joined with company details.

    Spark keeps only each task's top ``count`` rows per metric before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("metric").orderBy(desc("amount"), "ticker")
    )
    return (
        latest_metrics.unpivot(["ticker", "name"], HEADLINE_METRICS, "metric", "amount")
        .filter("amount != 0")
        .select("metric", rank.alias("rank"), "ticker", "name", "amount")
        .filter(col("rank") <= count)
    )


def sector_share(latest_metrics: DataFrame) -> DataFrame:
    """Compute each sector's sum and share per metric, given ``latest_non_null_values`` joined with company details."""
    total = F.sum("amount").over(Window.partitionBy("metric"))
    return (
        latest_metrics.filter("sector IS NOT NULL")
        .groupBy("sector")
        .agg(*(F.sum(name).alias(name) for name in SECTOR_METRICS))
        .unpivot("sector", SECTOR_METRICS, "metric", "amount")
        .filter("amount != 0")
        .withColumn("total", total)
        .selectExpr(
            "metric",
            "sector",
            "amount",
            "try_divide(double(100 * amount), total) AS share_pct",
        )
    )


def find_metric_extremes(latest_metrics: DataFrame) -> DataFrame:
    """Find the tickers with the highest and lowest net margin, the highest ROE and the highest debt to equity."""
    extremes = latest_metrics.withColumn("margin", unrounded_ratio("net_margin")).agg(
        highest("margin").alias("highest_margin"),
        lowest("margin").alias("lowest_margin"),
        highest("roe").alias("highest_roe"),
        when(F.count("roe") > 0, highest("debt_to_equity")).alias(
            "highest_debt_to_equity"
        ),
    )
    return (
        extremes.unpivot([], extremes.columns, "kind", "holder")
        .filter("holder IS NOT NULL")
        .selectExpr("kind", "holder.ticker", "holder.value AS ratio")
    )


def period_growth(statements: DataFrame) -> DataFrame:
    """Return the six growth metrics and their period-over-period percent change for each report with revenue."""
    window = _report_date_window()
    reports = statements.filter("revenue != 0").withColumns(
        {r: unrounded_ratio(r) for r in BRIEF_RATIOS}
    )
    with_prior = reports.withColumns(
        {
            "prior": lag(struct("report_date", *GROWTH_METRICS)).over(window),
            "is_latest": lead("report_date").over(window).isNull(),
        }
    )
    return with_prior.select(
        "ticker",
        "period",
        "report_date",
        col("prior.report_date").alias("prior_date"),
        "is_latest",
        *GROWTH_METRICS,
        *(
            percent_change(col(name), col(f"prior.{name}")).alias(f"{name}_pct")
            for name in GROWTH_METRICS
        ),
    )


def build_company_summaries(
    tracked: DataFrame, statements: DataFrame, closes: DataFrame
) -> DataFrame:
    """Build an annual and a quarterly summary row for each company from ``tracked_companies``.

    ``closes`` comes from ``price_facts.summarize_recent_closes``. Undefined ratios are filled with 0, and
    the current ratio is null for banks.
    """
    company_periods = tracked.withColumn("period", explode(lit([ANNUAL, QUARTERLY])))
    latest_reports = (
        period_growth(statements).filter("is_latest").drop("prior_date", "is_latest")
    )
    prices = closes.select(
        "ticker",
        col("close").alias("last_close"),
        percent_change(col("ticks"), col("base_1m")).alias("close_1m_pct"),
    )
    reports_with_prices = latest_reports.fillna(0.0, BRIEF_RATIOS).join(
        prices, "ticker", "left"
    )
    bank_overrides = {
        name: expr(f"if(is_bank, NULL, {name})")
        for name in ("current_ratio", "current_ratio_pct")
    }
    return company_periods.join(
        reports_with_prices, ["ticker", "period"], "left"
    ).withColumns({"has_data": col("report_date").isNotNull(), **bank_overrides})


def format_fundamentals(statements: DataFrame) -> DataFrame:
    """Format each report's revenue, net income and total assets as a label, compact amount and signed change."""
    metrics = ["revenue", "net_income", "total_assets"]

    def build_metric_struct(metric: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            lit(format_metric_label(metric)).alias("label"),
            col(metric).alias("amount"),
            col(f"before.{metric}").alias("prior"),
        )

    return (
        statements.withColumn(
            "before", lag(struct(*metrics)).over(_report_date_window())
        )
        .select(*STATEMENT_KEY, inline(array(*map(build_metric_struct, metrics))))
        .select(
            *STATEMENT_KEY,
            "metric",
            "label",
            format_nullable(compact(col("amount"))).alias("amount_text"),
            coalesce(exact_change(col("amount"), col("prior")), lit("")).alias(
                "change_text"
            ),
        )
    )
