"""The two end-to-end nightly jobs, from raw feeds to published outputs."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, unix_date

from tickerloom.operators import assembly, cleaning, fundamentals, merges
from tickerloom.operators.keys import (
    filter_by_tickers,
    last_per_key,
    resolve_duplicates,
    union_by_name,
)
from tickerloom.operators.reports import get_latest_annual_reports
from tickerloom.plans import dashboards, ingest
from tickerloom.plans.reports import export_standard_reports
from tickerloom.plans.warehouse import load_feeds
from tickerloom.schemas import STATEMENT_KEY, TABLES, VENDOR_COLUMNS
from tickerloom.sizing import saturates_cores
from tickerloom.sources.tables import Tables
from tickerloom.sources.text_files import write_csv
from tickerloom.steps import run_concurrently
from tickerloom.workspace import resolve_output_folder, staged

# Approximate CSV-to-Parquet size ratio for price bars.
CSV_SHARES = 8


def refresh_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Land the feeds under ``raw``, then write the cleaned tables and both insight documents to ``cleaned``.

    All outputs are overwritten, so an interrupted run is safe to rerun. Returns a summary of the
    published data for each tracked ticker.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, "dashboards", out_dir)
    landed_feeds = ingest.land_feeds(tables, f"{out_dir}/raw")
    cleaned_dfs = _publish_cleaned(tables, landed_feeds, f"{out_dir}/cleaned")
    _publish_insights(
        tables, cleaned_dfs, f"{out_dir}/cleaned", generated_at or datetime.now(UTC)
    )
    return _summarize_published_tickers(*cleaned_dfs, tables.read("tracked_tickers"))


def _publish_cleaned(
    tables: Tables, landed_feeds: ingest.LandedFeeds, out_dir: str
) -> list[DataFrame]:
    """Write and return the companies, prices and statements for tracked tickers, deduplicated by key.

    Prices come from the landed records, which already exclude exact duplicates and untracked tickers. The insights
    scan a few columns of each table repeatedly, so the returned DataFrames read staged Parquet rather than CSV.
    """

    def publish(name: str, stage: Callable[[str], DataFrame]) -> DataFrame:
        staged_df = stage(name)
        write_csv(staged_df, f"{out_dir}/{name}.csv")
        return staged_df

    tracked = tables.read("tracked_tickers")
    bars = cleaning.clean_prices(landed_feeds.fresh("raw_prices.csv"))
    reports = filter_by_tickers(
        _deduplicate_reports(tables, landed_feeds.reports), tracked
    )
    staging_steps = {
        "companies": partial(
            staged,
            filter_by_tickers(
                cleaning.clean_companies(tables.feed("raw_profiles")), tracked
            ),
        ),
        "stock_prices": partial(_stage_deduplicated_bars, bars),
        "financial_statements": partial(
            staged, cleaning.to_published_statements(reports)
        ),
    }
    publish_steps = {
        name: partial(publish, name, stage) for name, stage in staging_steps.items()
    }
    return list(run_concurrently(tables.spark, publish_steps).values())


def _stage_deduplicated_bars(bars: DataFrame, purpose: str) -> DataFrame:
    """Stage the first bar per ticker and date as Parquet. Large inputs only shuffle bars near a duplicate date."""

    def deduplicate_and_stage(df: DataFrame) -> DataFrame:
        return staged(merges.first_bars(df), purpose)

    columns = TABLES["stock_prices"].names
    bars = bars.select("row_id", *columns)
    if not saturates_cores(bars, CSV_SHARES):
        return deduplicate_and_stage(bars).select(*columns)
    return resolve_duplicates(
        staged(bars, purpose), deduplicate_and_stage, unix_date("date"), ["ticker"]
    ).select(*columns)


def _publish_insights(
    tables: Tables, cleaned_dfs: list[DataFrame], out_dir: str, generated_at: datetime
) -> None:
    typed_dfs = [cleaning.to_stored_types(df) for df in cleaned_dfs]

    def publish_market() -> None:
        dashboards.publish_market_insights(
            dashboards.market_captions(*typed_dfs), out_dir, generated_at
        )

    def publish_companies() -> None:
        captions = dashboards.company_captions(
            *typed_dfs, tables.read("tracked_tickers")
        )
        dashboards.publish_company_insights(captions, out_dir, generated_at)

    run_concurrently(
        tables.spark, {"market": publish_market, "companies": publish_companies}
    )


def _deduplicate_reports(tables: Tables, assembled_reports: DataFrame) -> DataFrame:
    """Keep one report per key, preferring the latest run and then wide feeds over the cell feed.

    The two sources are mapped to line items separately because they use different vendor columns.
    """
    pivoted_reports = assembly.pivot_amounts_with_aliases(
        assembled_reports, VENDOR_COLUMNS.values()
    )
    reports = union_by_name(
        [
            cleaning.clean_statements(tables.statement_feeds()),
            cleaning.map_line_items(pivoted_reports, keep=["run_at", "date"]),
        ]
    )
    precedence = struct("run_at", "feed_rank", "row_id", "date")
    return last_per_key(reports.filter("period IS NOT NULL"), STATEMENT_KEY, precedence)


def _summarize_published_tickers(
    companies: DataFrame, prices: DataFrame, statements: DataFrame, tracked: DataFrame
) -> DataFrame:
    price_summary = prices.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        F.max("date").alias("last_date"),
        max_by("close", "date").alias("last_close"),
    )
    report_counts = statements.groupBy("ticker").agg(count("*").alias("report_count"))
    latest_annual = get_latest_annual_reports(
        statements, col("revenue") != 0, "revenue", "net_margin"
    )
    return (
        fundamentals.tracked_companies(tracked, companies)
        .drop("is_bank")
        .join(price_summary, "ticker", "left")
        .join(report_counts, "ticker", "left")
        .join(
            latest_annual.withColumnRenamed("report_date", "fy_date"), "ticker", "left"
        )
        .fillna(0, ["bar_count", "report_count"])
    )


def sync_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feeds into the stored tables, then export the standard reports under ``reports``.

    Returns one summary row per report.
    """
    feeds = Tables(spark, data_dir)
    warehouse = feeds.writing_to(out_dir)
    load_feeds(feeds, warehouse)
    return export_standard_reports(warehouse, f"{warehouse.folder}/reports")
