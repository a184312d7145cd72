"""Build metrics, captions and insight documents for the market and company dashboards."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import fundamentals, insights, price_facts
from tickerloom.operators.keys import labelled, union_by_name
from tickerloom.sources.language_model import (
    CaptionWriter,
    get_configured_writer,
    with_answers,
)
from tickerloom.sources.tables import read_table, read_tables
from tickerloom.sources.text_files import write_json
from tickerloom.steps import run_concurrently
from tickerloom.workspace import checkpoint, resolve_output_folder, materialize_parquet

log = logging.getLogger(__name__)

STORED = ("companies", "stock_prices", "financial_statements")
MARKET_DOCUMENT = "insights_global.json"
COMPANY_DOCUMENTS = "insights_company.json"


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest non-null annual metrics for the market dashboard."""
    statements, companies = read_tables(
        spark, data_dir, "financial_statements", "companies"
    )
    return fundamentals.with_company(
        fundamentals.latest_non_null_values(statements), companies
    )


def metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies for each of the eight headline metrics."""
    return fundamentals.top_companies_by_metric(latest_known_values(spark, data_dir))


def sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of revenue, assets and net income."""
    return fundamentals.sector_share(latest_known_values(spark, data_dir))


def fundamental_standouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies with the highest and lowest net margin, highest ROE and highest leverage."""
    statements = read_table(spark, data_dir, "financial_statements")
    return fundamentals.find_metric_extremes(
        fundamentals.latest_non_null_values(statements)
    )


def trailing_12m_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month returns for companies with annual revenue, flagging the best and worst."""
    prices, statements = read_tables(
        spark, data_dir, "stock_prices", "financial_statements"
    )
    return price_facts.trailing_returns(
        prices, fundamentals.annual_with_revenue(statements)
    )


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period growth of six key metrics for annual and quarterly reports."""
    growth = fundamentals.period_growth(
        read_table(spark, data_dir, "financial_statements")
    )
    return growth.drop(*fundamentals.GROWTH_METRICS)


def trailing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's price change over the trailing day, month, quarter and year, measured in bars."""
    price_metrics = price_facts.price_facts(
        price_facts.summarize_recent_closes(read_table(spark, data_dir, "stock_prices"))
    )
    return price_metrics.select("ticker", "date", "close", *price_facts.CHANGE_COLUMNS)


def price_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's moving-average, crossover and Bollinger Band signals, and flag conflicts."""
    closes = price_facts.summarize_recent_closes(
        read_table(spark, data_dir, "stock_prices"), depth=50
    )
    return price_facts.price_facts(closes).select(
        "ticker",
        "date",
        "close",
        "ma20",
        "ma50",
        "gap20_pct",
        "gap50_pct",
        "ma_signal",
        "cross_signal",
        "band_pct",
        "band_signal",
        "bullish_count",
        "bearish_count",
        "has_conflict",
    )


def company_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for each tracked company's annual and quarterly executive summaries."""
    companies, prices, statements, tracked_tickers = read_tables(
        spark, data_dir, *STORED, "tracked_tickers"
    )
    closes = price_facts.summarize_recent_closes(
        prices, depth=price_facts.CHANGE_LAGS["1m"] + 1
    )
    summaries = fundamentals.build_company_summaries(
        fundamentals.tracked_companies(tracked_tickers, companies), statements, closes
    )
    return summaries.select(
        "ticker",
        "period",
        "name",
        "sector",
        "has_data",
        "report_date",
        *fundamentals.GROWTH_METRICS,
        "revenue_pct",
        "net_income_pct",
        "last_close",
        "close_1m_pct",
    )


def formatted_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format dashboard metrics for display as labels, abbreviated amounts and signed changes."""
    return fundamentals.format_fundamentals(
        read_table(spark, data_dir, "financial_statements")
    )


def global_insight_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write ``insights_global.json`` and return its fourteen captions with their underlying metrics."""
    captions = market_captions(*read_tables(spark, data_dir, *STORED))
    return publish_market_insights(
        captions, resolve_output_folder(spark, "insights", out_dir), generated_at
    )


def company_insight_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write ``insights_company.json`` and return each tracked company's three captions."""
    captions = company_captions(
        *read_tables(spark, data_dir, *STORED, "tracked_tickers")
    )
    return publish_company_insights(
        captions, resolve_output_folder(spark, "insights", out_dir), generated_at
    )


def model_written_captions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
    writer: CaptionWriter | None = None,
) -> DataFrame:
    """Rewrite every caption with a hosted LLM and write the results to both insight documents.

    Responses are cached under ``model_answers``, so reruns with the same ``out_dir`` only send requests for changed
    inputs. If the model fails or none is configured, the template caption is used and flagged as a placeholder.
    """
    out_dir = resolve_output_folder(spark, "insights", out_dir)
    generated_at = generated_at or datetime.now(UTC)
    caption_inputs = checkpoint(
        _build_caption_inputs(*read_tables(spark, data_dir, *STORED, "tracked_tickers"))
    )
    if not (writer := writer or get_configured_writer(spark)):
        log.warning(
            "No language model is set in spark.tickerloom.captions.url; new facts keep their fixed wording."
        )
    generated_captions = with_answers(
        caption_inputs, writer, f"{out_dir}/model_answers"
    ).selectExpr(
        *caption_inputs.columns,
        "coalesce(answer, facts) AS caption",
        "answer IS NULL AS is_placeholder",
    )
    captions = materialize_parquet(generated_captions, f"{out_dir}/model_captions")
    market_df = captions.filter("dashboard = 'global'").withColumnRenamed(
        "topic", "metric"
    )
    company_df = captions.filter("dashboard = 'company'").withColumnRenamed(
        "topic", "ticker"
    )
    write_json(
        insights.build_market_document(market_df, generated_at),
        f"{out_dir}/{MARKET_DOCUMENT}",
    )
    write_json(
        insights.build_company_documents(company_df, generated_at),
        f"{out_dir}/{COMPANY_DOCUMENTS}",
    )
    return captions


def _build_caption_inputs(
    companies: DataFrame,
    prices: DataFrame,
    statements: DataFrame,
    tracked_tickers: DataFrame,
) -> DataFrame:
    source_tables = (companies, prices, statements)
    caption_builders = {
        "global": lambda: market_captions(*source_tables).withColumnRenamed(
            "metric", "topic"
        ),
        "company": lambda: company_captions(
            *source_tables, tracked_tickers
        ).withColumnRenamed("ticker", "topic"),
    }
    return union_by_name(
        labelled(
            captions.selectExpr("section", "topic", "caption AS facts"),
            dashboard=dashboard,
        )
        for dashboard, captions in run_concurrently(
            prices.sparkSession, caption_builders
        ).items()
    )


def market_captions(
    companies: DataFrame, prices: DataFrame, statements: DataFrame
) -> DataFrame:
    """Build the market dashboard captions from DataFrames that match the stored table schemas."""
    latest_metrics = checkpoint(
        fundamentals.with_company(
            fundamentals.latest_non_null_values(statements), companies
        )
    )
    return insights.build_market_captions(
        fundamentals.top_companies_by_metric(latest_metrics, count=2),
        fundamentals.sector_share(latest_metrics),
        fundamentals.find_metric_extremes(latest_metrics),
        price_facts.trailing_returns(prices, latest_metrics),
    )


def company_captions(
    companies: DataFrame,
    prices: DataFrame,
    statements: DataFrame,
    tracked_tickers: DataFrame,
) -> DataFrame:
    """Build the company dashboard captions from DataFrames that match the stored table schemas."""
    tracked_companies = fundamentals.tracked_companies(tracked_tickers, companies)
    closes = checkpoint(price_facts.summarize_recent_closes(prices))
    summaries = fundamentals.build_company_summaries(
        tracked_companies, statements, closes
    )
    return insights.build_company_captions(
        tracked_companies, price_facts.price_facts(closes), summaries
    )


def publish_market_insights(
    captions: DataFrame, out_dir: str, generated_at: datetime | None
) -> DataFrame:
    """Write the market document, timestamped with ``generated_at`` (now if None), and return its captions."""
    captions = checkpoint(captions)
    document = insights.build_market_document(
        captions, generated_at or datetime.now(UTC)
    )
    write_json(document, f"{out_dir}/{MARKET_DOCUMENT}")
    return captions


def publish_company_insights(
    captions: DataFrame, out_dir: str, generated_at: datetime | None
) -> DataFrame:
    """Write the company documents, timestamped with ``generated_at`` (now if None), and return their captions."""
    captions = checkpoint(captions)
    documents = insights.build_company_documents(
        captions, generated_at or datetime.now(UTC)
    )
    write_json(documents, f"{out_dir}/{COMPANY_DOCUMENTS}")
    return captions
