"""Generate text captions from dashboard metrics and assemble them into nested documents."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from tickerloom.functions.formatting import (
    compact,
    format_fixed,
    format_metric_label,
    format_nullable,
    percent,
    concat_text,
    format_signed_percent,
)
from tickerloom.operators.fundamentals import HEADLINE_METRICS, SECTOR_METRICS
from tickerloom.operators.keys import union_by_name
from tickerloom.operators.price_facts import SIGNALS
from tickerloom.schemas import ANNUAL, QUARTERLY

# Market dashboard sections and the metrics captioned in each.
LEADERS = "row1"
SECTORS = "row2_sector"
MARGINS = "row2_bubble"
HEALTH = "row3_heatmap"
TRENDS = "row4_market_trends"
WHOLE_SECTION = "all"
MARKET_SECTIONS = {
    LEADERS: HEADLINE_METRICS,
    SECTORS: SECTOR_METRICS,
    MARGINS: [WHOLE_SECTION],
    HEALTH: [WHOLE_SECTION],
    TRENDS: [WHOLE_SECTION],
}

STOCK_SECTION = "stock"
SPAN_LABELS = {
    "1d": "a day",
    "1m": "a month",
    "3m": "three months",
    "12m": "twelve months",
}
SIGNAL_LABELS = {
    "ma_signal": "price against averages",
    "cross_signal": "average cross",
    "band_signal": "bands",
}


def _join_clauses(*clauses: Column) -> Column:
    """Join the non-null clauses into a sentence, or return null if all are null."""
    return concat_text(nullif(concat_ws(", ", *clauses), lit("")), ".")


def build_market_captions(
    leaders: DataFrame, sectors: DataFrame, extremes: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build the 14 market dashboard captions, each with the two data points it compares."""
    sector_rank = row_number().over(
        Window.partitionBy("metric").orderBy(desc("amount"), "sector")
    )
    facts = union_by_name(
        [
            leaders.selectExpr(
                f"'{LEADERS}' AS section",
                "metric",
                "rank",
                "ticker AS who",
                "amount AS value",
            ),
            sectors.withColumn("rank", sector_rank).selectExpr(
                f"'{SECTORS}' AS section",
                "metric",
                "rank",
                "sector AS who",
                "amount AS value",
                "share_pct",
            ),
            extremes.selectExpr(
                f"if(endswith(kind, 'margin'), '{MARGINS}', '{HEALTH}') AS section",
                "if(kind IN ('highest_margin', 'highest_roe'), 1, 2) AS rank",
                "ticker AS who",
                "ratio AS value",
            ),
            returns.filter("is_best OR is_worst").selectExpr(
                f"'{TRENDS}' AS section",
                "explode(array(if(is_best, 1, NULL), if(is_worst, 2, NULL))) AS rank",
                "ticker AS who",
                "return_pct AS value",
            ),
            _market_caption_keys(leaders),
        ]
    ).fillna(WHOLE_SECTION, "metric")
    pivot_exprs = [
        expr(f"max({column}) FILTER (WHERE rank = {rank}) AS {role}{suffix}")
        for rank, role in enumerate(("subject", "counterpart"), start=1)
        for column, suffix in (
            ("who", ""),
            ("value", "_value"),
            ("share_pct", "_share"),
        )
    ]
    pivoted = facts.groupBy("section", "metric").agg(
        F.max("label").alias("label"), *pivot_exprs
    )
    return pivoted.withColumn("caption", _market_caption()).drop(
        "label", "subject_share", "counterpart_share"
    )


def _market_caption_keys(df: DataFrame) -> DataFrame:
    """Return one row per section and metric, so those without data still get a fallback caption."""
    value_rows = (
        f"('{s}', '{m}', '{format_metric_label(m)}')"
        for s, metrics in MARKET_SECTIONS.items()
        for m in metrics
    )
    return df.sparkSession.sql(
        f"VALUES {', '.join(value_rows)} AS slots(section, metric, label)"
    )


def _market_caption() -> Column:
    label = col("label")
    subject = col("subject")
    counterpart = col("counterpart")
    value = col("subject_value")
    other_value = col("counterpart_value")
    share = format_fixed(col("subject_share"), 1)
    other_share = format_fixed(col("counterpart_share"), 1)
    amount = compact(value)
    other_amount = compact(other_value)
    templates = {
        LEADERS: [
            concat_text(subject, " leads on ", label, " with ", amount),
            concat_text("ahead of ", counterpart, " with ", other_amount),
        ],
        SECTORS: [
            concat_text(subject, " is the largest sector by ", label, " with ", amount),
            concat_text("or ", share, "% of the total"),
            concat_text("followed by ", counterpart, " with ", other_amount),
            concat_text("or ", other_share, "%"),
        ],
        MARGINS: [
            concat_text(subject, " has the highest net margin at ", percent(value)),
            concat_text("and ", counterpart, " the lowest at ", percent(other_value)),
        ],
        HEALTH: [
            concat_text(
                subject, " earns the highest return on equity at ", percent(value)
            ),
            concat_text(
                "while ",
                counterpart,
                " carries the most debt at ",
                format_fixed(other_value, 2),
                " times its equity",
            ),
        ],
        TRENDS: [
            concat_text(
                subject,
                " did best over the last twelve months at ",
                format_signed_percent(value),
            ),
            concat_text(
                "and ", counterpart, " worst at ", format_signed_percent(other_value)
            ),
        ],
    }
    captions = (
        when(col("section") == section, _join_clauses(*clauses))
        for section, clauses in templates.items()
    )
    return coalesce(*captions, lit("There is no data for this chart yet."))


def build_company_captions(
    companies: DataFrame, price_facts: DataFrame, report_metrics: DataFrame
) -> DataFrame:
    """Build a stock caption and two executive summaries for each company in ``fundamentals.tracked_companies``."""
    stock_captions = companies.join(price_facts, "ticker", "left").select(
        "ticker",
        lit(STOCK_SECTION).alias("section"),
        col("date").isNotNull().alias("has_data"),
        col("date").alias("as_of"),
        col("close").cast("double").alias("headline"),
        _stock_caption().alias("caption"),
    )
    summary_captions = report_metrics.select(
        "ticker",
        col("period").alias("section"),
        "has_data",
        col("report_date").alias("as_of"),
        col("revenue").cast("double").alias("headline"),
        _summary_caption().alias("caption"),
    )
    return stock_captions.unionByName(summary_captions)


def _stock_caption() -> Column:
    def format_signals(direction: int) -> Column:
        labels = (
            when(col(name) == values[direction], SIGNAL_LABELS[name])
            for name, values in SIGNALS.items()
        )
        return concat_ws(" and ", *labels)

    def format_moving_average(length: int) -> Column:
        gap = concat_text(
            " (the close is ",
            format_signed_percent(col(f"gap{length}_pct"), 2),
            " from it)",
        )
        return concat_text(
            f"{length} days ",
            format_fixed(col(f"ma{length}"), 2),
            coalesce(gap, lit("")),
        )

    changes = (
        concat_text(
            format_signed_percent(col(f"change_{span}_pct"), 2), f" over {label}"
        )
        for span, label in SPAN_LABELS.items()
    )
    sentences = [
        _join_clauses(
            concat_text(
                col("ticker"),
                " closed at ",
                format_fixed(col("close"), 2),
                " on ",
                col("date"),
            ),
            *changes,
        ),
        _join_clauses(
            concat_text("Moving averages: ", format_moving_average(20)),
            format_moving_average(50),
        ),
        _join_clauses(
            concat_text("Against them the price looks ", col("ma_signal")),
            concat_text("and they stand in a ", col("cross_signal"), " cross"),
        ),
        _join_clauses(
            concat_text(
                "It sits at ",
                format_fixed(col("band_pct"), 0),
                "% of its Bollinger band",
            ),
            concat_text("which is ", col("band_signal")),
        ),
        when(
            col("has_conflict"),
            concat_text(
                "The signals conflict: up by ",
                format_signals(0),
                ", down by ",
                format_signals(1),
                ".",
            ),
        ),
    ]
    fallback = concat_text("There is no data on recent prices for ", col("ticker"), ".")
    return when(col("date").isNull(), fallback).otherwise(concat_ws(" ", *sentences))


def _summary_caption() -> Column:
    def append_change(text: Column, metric: str) -> Column:
        change = concat_text(" (", format_signed_percent(col(f"{metric}_pct")), ")")
        return concat(text, coalesce(change, lit("")))

    def format_metric(prefix: str, metric: str, formatter) -> Column:
        return append_change(concat_text(prefix, formatter(col(metric))), metric)

    def format_two_decimals(value: Column) -> Column:
        return format_fixed(value, 2)

    period_label = when(col("period") == ANNUAL, "annual").otherwise("quarterly")
    company = concat_ws(
        ", ", "ticker", nullif("name", "ticker"), concat_text("sector ", col("sector"))
    )
    sentences = [
        concat_text(
            company, ": ", period_label, " report of ", col("report_date"), "."
        ),
        _join_clauses(
            format_metric("Revenue was ", "revenue", compact),
            format_metric(
                "net income ",
                "net_income",
                lambda amount: format_nullable(compact(amount)),
            ),
        ),
        _join_clauses(
            format_metric("Net margin was ", "net_margin", percent),
            format_metric("return on equity ", "roe", percent),
        ),
        _join_clauses(
            format_metric(
                "Debt to equity stood at ", "debt_to_equity", format_two_decimals
            ),
            format_metric(
                "the current ratio at ", "current_ratio", format_two_decimals
            ),
        ),
        when(
            col("revenue_pct").isNotNull(),
            "Brackets give relative changes since the report before.",
        ),
        _join_clauses(
            concat_text(
                "The stock last closed at ", format_two_decimals(col("last_close"))
            ),
            concat_text(format_signed_percent(col("close_1m_pct")), " over a month"),
        ),
    ]
    fallback = concat_text(
        "There is no data from ", period_label, " reports for ", col("ticker"), "."
    )
    return when(col("has_data"), concat_ws(" ", *sentences)).otherwise(fallback)


def build_market_document(captions: DataFrame, generated_at: datetime) -> DataFrame:
    """Build a single record with the market captions nested by section and metric."""

    def build_section(name: str, metrics: Sequence[str]) -> Column:
        fields = [
            _caption_where(f"section = '{name}' AND metric = '{metric}'").alias(metric)
            for metric in metrics
        ]
        return (fields[0] if metrics == [WHOLE_SECTION] else struct(*fields)).alias(
            name
        )

    return captions.agg(
        *(build_section(*entry) for entry in MARKET_SECTIONS.items()),
        _format_utc_timestamp(generated_at),
    )


def build_company_documents(captions: DataFrame, generated_at: datetime) -> DataFrame:
    """Build one record per ticker with its captions nested by section."""
    summaries = (
        struct(
            _caption_where(f"section = '{period}'").alias("executive_summary")
        ).alias(period)
        for period in (ANNUAL, QUARTERLY)
    )
    stock_caption = _caption_where(f"section = '{STOCK_SECTION}'").alias(STOCK_SECTION)
    return captions.groupBy("ticker").agg(
        stock_caption, *summaries, _format_utc_timestamp(generated_at)
    )


def _caption_where(condition: str) -> Column:
    return expr(f"max(caption) FILTER (WHERE {condition})")


def _format_utc_timestamp(generated_at: datetime) -> Column:
    """Format the timestamp as ISO 8601 in UTC. Naive datetimes are assumed to be UTC."""
    utc_timestamp = (
        generated_at.astimezone(UTC)
        if generated_at.tzinfo
        else generated_at.replace(tzinfo=UTC)
    )
    return lit(utc_timestamp.isoformat()).alias("_generated_at")
