"""Structured Streaming implementation of the nightly refresh.

Each job merges all unprocessed feed files and then stops. Checkpoints are stored alongside the
tables, under ``progress``, so a later run with the same ``out_dir`` resumes from them.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import cleaning, merges
from tickerloom.operators.quality import with_ticker_totals
from tickerloom.schemas import STATEMENT_FEEDS, STATEMENT_KEY, STORED_KEYS
from tickerloom.sizing import task_count
from tickerloom.sources.tables import Tables
from tickerloom.steps import run_concurrently
from tickerloom.streaming import sinks
from tickerloom.workspace import checkpoint


class FeedStreams:
    """Streams the feeds in ``data_dir`` into the tables in ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int | None,
    ):
        self.feeds = Tables(spark, data_dir)
        self.warehouse = self.feeds.writing_to(out_dir)
        self.files_per_batch = files_per_batch

    def merge_profiles(self) -> None:
        """Upsert new profiles into the companies table."""
        sinks.initialize_table(self.warehouse, "companies")
        profiles = cleaning.clean_profiles(self._stream("raw_profiles"))
        self._drain(
            "companies",
            profiles,
            lambda batch_df, _: sinks.merge_profiles(self.warehouse, batch_df),
        )

    def merge_prices(self, with_facts: bool = False) -> None:
        """Merge new bars into the prices table and optionally refresh the price facts.

        A micro-batch may contain the entire feed, so shuffle partitions are sized for that case.
        The config is set on the stream's own session and does not affect the caller's.
        """
        table_names = (
            ["stock_prices", sinks.PRICE_FACTS] if with_facts else ["stock_prices"]
        )
        for name in table_names:
            sinks.initialize_table(self.warehouse, name)
        num_partitions = task_count(self.feeds.feed("raw_prices"))

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            batch_df.sparkSession.conf.set(
                "spark.sql.shuffle.partitions", num_partitions
            )
            warehouse = replace(self.warehouse, spark=batch_df.sparkSession)
            bars = checkpoint(merges.first_bars(batch_df))
            sinks.merge_bars(warehouse, bars)
            if with_facts:
                sinks.refresh_price_facts(warehouse, bars)

        self._drain(
            table_names[-1],
            cleaning.clean_prices(self._stream("raw_prices")),
            merge_batch,
        )

    def merge_statements(self) -> None:
        """Upsert new reports into the financial statements table."""
        sinks.initialize_table(self.warehouse, "financial_statements")
        reports = cleaning.clean_statements(
            [self._stream(name) for name in STATEMENT_FEEDS]
        )
        self._drain(
            "financial_statements",
            reports,
            partial(sinks.merge_reports, self.warehouse),
        )

    def _stream(self, feed_name: str) -> DataFrame:
        return self.feeds.stream(feed_name, self.files_per_batch)

    def _drain(
        self, name: str, stream_df: DataFrame, sink: Callable[[DataFrame, int], None]
    ) -> None:
        writer = stream_df.writeStream.foreachBatch(sink).trigger(availableNow=True)
        writer.start(
            checkpointLocation=f"{self.warehouse.folder}/progress/{name}"
        ).awaitTermination()


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new profiles, bars and statements, and return control totals per ticker.

    Fact rows with no matching company are retained because the profile may arrive later.
    """
    streams = FeedStreams(spark, data_dir, out_dir, files_per_batch)
    steps = (streams.merge_profiles, streams.merge_prices, streams.merge_statements)
    run_concurrently(spark, dict(zip(STORED_KEYS, steps)))
    companies, prices, statements = map(streams.warehouse.read, STORED_KEYS)
    company_attributes = companies.select("ticker", "name", "sector", "last_updated")
    return with_ticker_totals(company_attributes, prices, statements, "full")


def stream_price_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert new bars, handling late and duplicate deliveries, and return all bars inserted so far."""
    streams = FeedStreams(spark, data_dir, out_dir, files_per_batch)
    streams.merge_prices()
    return (
        streams.warehouse.versioned("stock_prices")
        .read(sinks.BAR_LINEAGE_SCHEMA)
        .filter("row_id IS NOT NULL")
    )


def stream_statement_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert statements, recompute their ratios and return the reports inserted or updated by the feeds."""
    streams = FeedStreams(spark, data_dir, out_dir, files_per_batch)
    streams.merge_statements()
    return sinks.read_streamed_reports(streams.warehouse).selectExpr(
        *STATEMENT_KEY,
        "row_id",
        "deliveries",
        "was_stored",
        "revenue",
        "net_income",
        "total_equity",
        "feed_net_margin AS net_margin",
        "feed_roe AS roe",
    )


def stream_price_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each ticker's latest close, daily change, moving averages and signal."""
    streams = FeedStreams(spark, data_dir, out_dir, files_per_batch)
    streams.merge_prices(with_facts=True)
    return sinks.read_price_facts(streams.warehouse)
