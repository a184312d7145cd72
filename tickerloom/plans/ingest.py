"""Land and clean the vendor feeds."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tickerloom.functions.dates import from_utc_stamp, utc_stamp
from tickerloom.operators import assembly, cleaning
from tickerloom.operators.keys import (
    filter_feed_by_tickers,
    filter_by_tickers,
    labelled,
    union_by_name,
)
from tickerloom.schemas import ANNUAL, QUARTERLY, RUN_FOLDER
from tickerloom.sources.filesystem import has_data
from tickerloom.sources.tables import Tables
from tickerloom.sources.text_files import publish_csv, write_csv
from tickerloom.steps import run_concurrently
from tickerloom.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

STATEMENT_FILES = {
    ANNUAL: "raw_financials.csv",
    QUARTERLY: "raw_financials_quarterly.csv",
}
SURPLUS_FILE = "raw_financials_surplus.csv"


def assemble_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each download's three financial statements into wide reports and write them as CSV.

    The annual and quarterly outputs have one column per distinct label; the returned DataFrame
    has only the standard columns. If a download has too many labels to pivot, its unmapped amounts
    are written in long format to ``raw_financials_surplus.csv``.
    """
    out_dir = resolve_output_folder(spark, "statements", out_dir)
    reports = checkpoint(
        assembly.assemble_reports(Tables(spark, data_dir).feed("raw_statement_cells"))
    )
    outputs = _build_statement_outputs(reports, out_dir)
    run_concurrently(
        spark,
        {
            name: partial(write_csv, df, f"{out_dir}/{name}")
            for name, df in outputs.items()
        },
    )
    return assembly.pivot_amounts(reports)


def land_vendor_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write four raw CSV outputs for the tracked tickers and return record counts by run, file and ticker."""
    outputs = land_feeds(
        Tables(spark, data_dir), resolve_output_folder(spark, "raw", out_dir)
    ).outputs
    records = union_by_name(
        labelled(df.select(RUN_FOLDER, "ticker"), file_name=name)
        for name, df in outputs.items()
    )
    counts = records.groupBy(RUN_FOLDER, "file_name", "ticker").agg(
        count("*").alias("record_count")
    )
    return counts.select(
        from_utc_stamp(col(RUN_FOLDER)).alias("run_at"),
        "file_name",
        "ticker",
        "record_count",
    )


class LandedFeeds(NamedTuple):
    """The full raw outputs keyed by file name, plus the current batch's assembled reports and run IDs."""

    outputs: dict[str, DataFrame]
    reports: DataFrame
    runs: list[str]

    def fresh(self, name: str) -> DataFrame:
        """Return an output's records from the current batch or with a null run ID, restoring ``run_at``."""
        run_col = col(RUN_FOLDER)
        return (
            self.outputs[name]
            .filter(run_col.isin(self.runs) | run_col.isNull())
            .withColumn("run_at", from_utc_stamp(run_col))
        )


def land_feeds(tables: Tables, out_dir: str) -> LandedFeeds:
    """Write the four raw outputs partitioned by run. Reprocessing a run overwrites all of its partitions."""
    spark = tables.spark
    tracked_tickers = tables.read("tracked_tickers")
    profiles, prices, cells = map(
        tables.feed, ("raw_profiles", "raw_prices", "raw_statement_cells")
    )
    run_timestamps = (
        union_by_name(feed.select("run_at") for feed in (profiles, prices, cells))
        .dropna()
        .distinct()
    )
    run_ids = [
        run_id
        for (run_id,) in run_timestamps.select(utc_stamp(col("run_at"))).collect()
    ]

    def land_output(name: str, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(RUN_FOLDER, utc_stamp(col("run_at"))).drop("run_at")
        return publish_csv(output_df, f"{out_dir}/{name}", RUN_FOLDER, run_ids)

    def land_statements() -> tuple[dict[str, DataFrame], DataFrame]:
        reports = checkpoint(
            filter_by_tickers(assembly.assemble_reports(cells), tracked_tickers)
        )
        statement_outputs = _build_statement_outputs(reports, out_dir)
        written_outputs = run_concurrently(
            spark,
            {
                name: partial(land_output, name, df)
                for name, df in statement_outputs.items()
            },
        )
        return {
            name: written_outputs[name] for name in STATEMENT_FILES.values()
        }, reports

    feeds = {
        "raw_companies.csv": cleaning.parse_profiles(
            filter_feed_by_tickers(profiles, tracked_tickers)
        ).distinct(),
        "raw_prices.csv": filter_feed_by_tickers(
            cleaning.distinct_bars_with_close(prices), tracked_tickers
        ),
    }
    steps = {name: partial(land_output, name, df) for name, df in feeds.items()}
    outputs = run_concurrently(spark, {**steps, "statements": land_statements})
    statements, reports = outputs.pop("statements")
    return LandedFeeds(outputs | statements, reports, run_ids)


def _build_statement_outputs(reports: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Return statement DataFrames by file name, including the surplus output only if needed or already on disk."""
    column_names, all_labels_mapped = assembly.discover_column_names(reports)
    wide_df = assembly.pivot_amounts(reports, column_names)
    outputs = {
        name: wide_df.filter(col("report_period") == period)
        for period, name in STATEMENT_FILES.items()
    }
    if not all_labels_mapped or has_data(
        reports.sparkSession, f"{out_dir}/{SURPLUS_FILE}"
    ):
        outputs[SURPLUS_FILE] = assembly.unmapped_amounts(reports, column_names)
    if not all_labels_mapped:
        top_unmapped_counts = dict(
            outputs[SURPLUS_FILE]
            .groupBy("ticker")
            .count()
            .orderBy(desc("count"), "ticker")
            .take(10)
        )
        log.warning(
            "Too many labels for columns; see %s. The most amounts there: %s.",
            SURPLUS_FILE,
            top_unmapped_counts,
        )
    return outputs


def clean_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the vendor's profile JSON, deduplicate by ticker, write ``companies.csv`` and return the rows."""
    companies = checkpoint(
        cleaning.clean_companies(Tables(spark, data_dir).feed("raw_profiles"))
    )
    write_csv(
        companies, f"{resolve_output_folder(spark, 'cleaned', out_dir)}/companies.csv"
    )
    return companies


def clean_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid price bars with UTC dates and adjusted closes to ``stock_prices.csv`` and return them."""
    bars = cleaning.clean_prices(Tables(spark, data_dir).feed("raw_prices")).drop(
        "run_at"
    )
    write_csv(
        bars, f"{resolve_output_folder(spark, 'cleaned', out_dir)}/stock_prices.csv"
    )
    return bars


def clean_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Annual and quarterly reports with their ratios, also written to ``financial_statements.csv``."""
    reports = cleaning.clean_statements(Tables(spark, data_dir).statement_feeds())
    statements = cleaning.to_published_statements(reports)
    write_csv(
        statements,
        f"{resolve_output_folder(spark, 'cleaned', out_dir)}/financial_statements.csv",
    )
    return statements
