"""Standard reports and lookups over the stored tables, with CSV export."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by

from tickerloom.operators import reports
from tickerloom.operators.keys import filter_by_tickers, labelled, union_by_name
from tickerloom.operators.ratios import RATIOS, stored_ratio, with_derived_metrics
from tickerloom.operators.series import get_latest_rows, filter_latest_date
from tickerloom.schemas import STATEMENT_KEY
from tickerloom.sources.tables import Tables, read_table, read_tables
from tickerloom.sources.text_files import output_sort_key, publish_csv
from tickerloom.steps import attempt, run_concurrently
from tickerloom.workspace import resolve_output_folder

FUNDAMENTALS = ("financial_statements", "companies")


class Report(NamedTuple):
    """A standard report definition: its transformation, input tables and key column."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: str = "ticker"

    def over(self, tables: Tables) -> DataFrame:
        """Compute the report from ``tables`` and return its sorted rows."""
        return self.compute(*map(tables.read, self.inputs))


# Entry order determines the output file names, result1 to result8.
STANDARD_REPORTS = {
    "top_revenue": Report(reports.top_revenue, FUNDAMENTALS),
    "top_net_margin": Report(reports.top_net_margin, FUNDAMENTALS),
    "high_leverage": Report(reports.high_leverage, FUNDAMENTALS),
    "top_roe": Report(reports.top_roe, FUNDAMENTALS),
    "sector_profitability": Report(
        reports.sector_profitability, FUNDAMENTALS, key="sector"
    ),
    "pe_ratio": Report(reports.pe_ratio, ("stock_prices", "financial_statements")),
    "price_volatility": Report(reports.price_volatility, ("stock_prices",)),
    "moving_average_30": Report(reports.recent_moving_average, ("stock_prices",)),
}


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by revenue in their latest fiscal year."""
    return STANDARD_REPORTS["top_revenue"].over(Tables(spark, data_dir))


def top_net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by net margin in their latest fiscal year."""
    return STANDARD_REPORTS["top_net_margin"].over(Tables(spark, data_dir))


def high_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with debt-to-equity above 2, with their current and interest coverage ratios."""
    return STANDARD_REPORTS["high_leverage"].over(Tables(spark, data_dir))


def top_roe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by return on equity."""
    return STANDARD_REPORTS["top_roe"].over(Tables(spark, data_dir))


def sector_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average net margin and return on equity per sector."""
    return STANDARD_REPORTS["sector_profitability"].over(Tables(spark, data_dir))


def pe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-to-earnings ratio for tickers that traded on the latest date."""
    return STANDARD_REPORTS["pe_ratio"].over(Tables(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closing price volatility over its full history."""
    return STANDARD_REPORTS["price_volatility"].over(Tables(spark, data_dir))


def moving_average_30(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the latest 100 closes with their 30-day moving average, for each ticker or only ``ticker``."""
    report_df = STANDARD_REPORTS["moving_average_30"].over(Tables(spark, data_dir))
    return report_df if ticker is None else report_df.filter(col("ticker") == ticker)


def recent_prices(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the latest 100 bars for each tracked ticker, or for ``ticker`` if given."""
    return get_latest_rows(
        _lookup_ticker(Tables(spark, data_dir), "stock_prices", ticker), 100
    )


def statement_history(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return all annual and quarterly reports for each tracked ticker, or for ``ticker`` if given."""
    return reports.statement_history(
        _lookup_ticker(Tables(spark, data_dir), "financial_statements", ticker)
    )


def _lookup_ticker(tables: Tables, name: str, ticker: str | None) -> DataFrame:
    if ticker is None:
        return filter_by_tickers(tables.read(name), tables.read("tracked_tickers"))
    return tables.read(name).filter(col("ticker") == ticker)


def statement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen ratios for each stored statement, rounded to four decimals as in the reports."""
    metrics_df = with_derived_metrics(
        read_table(spark, data_dir, "financial_statements"), stored_ratio
    )
    return metrics_df.select(*STATEMENT_KEY, "non_current_assets", *RATIOS)


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars on the latest date, enriched with company name and sector."""
    prices, companies = read_tables(spark, data_dir, "stock_prices", "companies")
    return filter_latest_date(prices).join(
        companies.select("ticker", "name", "sector"), "ticker", "left"
    )


def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the eight standard reports as CSV and return a summary of each output."""
    return export_standard_reports(
        Tables(spark, data_dir), resolve_output_folder(spark, "reports", out_dir)
    )


def export_standard_reports(tables: Tables, out_dir: str) -> DataFrame:
    """Register each report as a temp view under its name and write it to ``result1`` ... ``result8``.

    Returns each output's row count and first and last key, read back from the written files.
    A failed report is logged and listed with a null count; the remaining reports are still written.
    """
    spark = tables.spark
    file_names = {
        name: f"result{index}" for index, name in enumerate(STANDARD_REPORTS, start=1)
    }
    export_steps = {
        name: partial(
            attempt, f"export {name}", _export, tables, name, f"{out_dir}/{file_name}"
        )
        for name, file_name in file_names.items()
    }
    null_summary = spark.sql(
        "SELECT bigint(NULL) AS row_count, string(NULL) AS first_key, string(NULL) AS last_key"
    )
    return union_by_name(
        labelled(
            null_summary if summary is None else summary,
            report=name,
            file_name=file_names[name],
        )
        for name, summary in run_concurrently(spark, export_steps).items()
    )


def _export(tables: Tables, name: str, path: str) -> DataFrame:
    report = STANDARD_REPORTS[name]
    report_df = report.over(tables)
    report_df.createOrReplaceTempView(name)
    written_df = publish_csv(report_df, path).select(
        report.key, output_sort_key().alias("position")
    )
    return written_df.agg(
        count("*").alias("row_count"),
        min_by(report.key, "position").alias("first_key"),
        max_by(report.key, "position").alias("last_key"),
    )
