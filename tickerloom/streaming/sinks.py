"""``foreachBatch`` sinks that merge cleaned feed rows into the warehouse tables.

State is kept in the target tables, with no watermark or state store, so late data is never dropped.
Each sink is idempotent when a batch is replayed after a restart, and its result does not depend on
batch boundaries or order. A batch reads and writes only the affected partitions: months for prices,
and ticker buckets for the other tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tickerloom.operators import merges, price_facts
from tickerloom.operators.cleaning import to_stored_types
from tickerloom.operators.keys import filter_by_tickers, last_per_key, union_by_name
from tickerloom.operators.ratios import feed_ratio, stored_ratio, with_derived_metrics
from tickerloom.schemas import (
    MONTH_PARTITION_EXPR,
    TICKER_BUCKET_EXPR,
    COMPANY_KEY,
    PRICE_KEY,
    STATEMENT_KEY,
    TABLES,
)
from tickerloom.sizing import task_count
from tickerloom.sources.tables import Tables
from tickerloom.sources.versioned import VersionedTable
from tickerloom.workspace import checkpoint

# The lineage columns record a bar's position in the feed. Both are null for pre-existing bars.
BAR_LINEAGE_SCHEMA = StructType(
    [
        *TABLES["stock_prices"],
        StructField("row_id", LongType()),
        StructField("run_at", TimestampType()),
    ]
)

# Lineage columns added to streamed reports. All are null for reports that no stream has written.
REPORT_LINEAGE_DDL = (
    "row_id long, feed_rank int, batch_id long, deliveries long, was_stored boolean, "
    "feed_net_margin double, feed_roe double"
)

PRICE_FACTS = "price_facts"
FACT_COLUMNS = [
    "ticker",
    "bar_count",
    "date",
    "close",
    "change_1d_pct",
    "ma20",
    "ma50",
    "ma_signal",
]
FACT_LOOKBACK_BARS = 50

_FACT_STATE_DDL = (
    "ticker string, bar_count long, date date, close decimal(15, 4), change_1d_pct double, ma20 double, ma50 double, "
    "ma_signal string, months array<struct<month: int, closes: long>>"
)


def initialize_table(warehouse: Tables, name: str) -> None:
    """Write the initial version of a stream's target table, unless it already exists."""
    table = (
        _facts_table(warehouse) if name == PRICE_FACTS else warehouse.versioned(name)
    )
    if table.exists():
        return
    if name == PRICE_FACTS:
        prices = warehouse.read("stock_prices")
        table.replace(_compute_price_facts(prices, _monthly_counts(prices)))
    elif name == "financial_statements":
        table.replace(with_derived_metrics(warehouse.read(name), stored_ratio))
    else:
        table.replace(warehouse.read(name))


def merge_profiles(warehouse: Tables, profiles: DataFrame) -> None:
    """Upsert profiles into the companies table."""
    table = warehouse.versioned("companies")
    profiles = checkpoint(profiles)
    table.replace_parts(
        merges.upsert_companies(table.read(parts=table.parts_of(profiles)), profiles)
    )


def merge_bars(warehouse: Tables, bars: DataFrame) -> None:
    """Insert new bars from a batch already deduplicated by ``merges.first_bars``.

    This is normally append-only. If a bar arrives out of order, with a lower ``row_id`` than the stored
    bar for its key, it replaces that bar and the affected month partitions are rewritten.
    """
    table = warehouse.versioned("stock_prices")
    existing = table.read(BAR_LINEAGE_SCHEMA, table.parts_of(bars))
    existing_keys = existing.selectExpr(
        *PRICE_KEY, "true AS is_held", "row_id AS held_row_id"
    )
    existing_keys = existing_keys.repartition(task_count(existing), *PRICE_KEY)
    upserts = bars.join(existing_keys, PRICE_KEY, "left").filter(
        "is_held IS NULL OR row_id < held_row_id"
    )
    changes = checkpoint(to_stored_types(upserts))
    if changes.filter("is_held").isEmpty():
        table.append(changes.select(*BAR_LINEAGE_SCHEMA.names))
    else:
        table.replace_parts(
            merges.upsert_by_key(
                table.read(BAR_LINEAGE_SCHEMA, table.parts_of(changes)),
                changes,
                PRICE_KEY,
            )
        )


def refresh_price_facts(warehouse: Tables, bars: DataFrame) -> None:
    """Recompute price facts for the tickers in a merged batch.

    The facts table stores monthly close counts per ticker. Counts are recomputed for the batch's months, then
    used to find the month partitions that cover the lookback window. No other price partitions are read.
    """
    table = _facts_table(warehouse)
    prices_table = warehouse.versioned("stock_prices")
    existing = table.read(table.declared, table.parts_of(bars))
    batch_months = prices_table.parts_of(bars)
    unchanged_counts = (
        filter_by_tickers(existing, bars)
        .select("ticker", inline("months"))
        .filter(~col("month").isin(batch_months))
    )
    updated_counts = _monthly_counts(
        filter_by_tickers(prices_table.read(prices_table.declared, batch_months), bars)
    )
    counts = checkpoint(unchanged_counts.unionByName(updated_counts))

    later_close_count = F.sum("closes").over(
        Window.partitionBy("ticker").orderBy(desc("month"))
    ) - col("closes")
    lookback_months = (
        counts.withColumn("newer", later_close_count)
        .filter(col("newer") < FACT_LOOKBACK_BARS)
        .select("month")
        .distinct()
    )
    recent_prices = prices_table.read(
        prices_table.declared, [month for (month,) in lookback_months.collect()]
    )
    updated_facts = _compute_price_facts(filter_by_tickers(recent_prices, bars), counts)
    table.replace_parts(
        merges.filter_new_rows(
            existing, bars.select("ticker").distinct(), COMPANY_KEY
        ).unionByName(updated_facts)
    )


def read_price_facts(warehouse: Tables) -> DataFrame:
    """Read price facts for tickers with sufficient price history."""
    table = _facts_table(warehouse)
    return (
        table.read(table.declared)
        .filter(col("bar_count") > price_facts.INSUFFICIENT_BARS_THRESHOLD)
        .select(*FACT_COLUMNS)
    )


def _facts_table(warehouse: Tables) -> VersionedTable:
    path = f"{warehouse.folder}/{PRICE_FACTS}"
    return VersionedTable(
        warehouse.spark,
        path,
        StructType.fromDDL(_FACT_STATE_DDL),
        TICKER_BUCKET_EXPR,
        COMPANY_KEY,
    )


def _monthly_counts(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker", expr(MONTH_PARTITION_EXPR).alias("month")).agg(
        count("close").alias("closes")
    )


def _compute_price_facts(prices: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute one row of facts per ticker in ``counts``. Only the latest closes are shuffled, not the full history."""
    months = sort_array(collect_list(struct("month", "closes"))).alias("months")
    totals = counts.groupBy("ticker").agg(F.sum("closes").alias("bar_count"), months)
    facts = price_facts.price_facts(
        price_facts.summarize_recent_closes(prices, FACT_LOOKBACK_BARS)
    )
    return totals.join(facts.drop("bar_count"), "ticker", "left").select(
        *FACT_COLUMNS, "months"
    )


def merge_reports(warehouse: Tables, reports: DataFrame, batch_id: int) -> None:
    """Upsert the latest report per key by ingestion order, and count deliveries per key.

    Ratios are stored the same way as in the batch load. Each row records the last ``batch_id`` that updated it,
    so a replayed batch is not double-counted.
    """
    table = warehouse.versioned("financial_statements")
    lineage_columns = {
        "batch_id": lit(batch_id),
        **{f"feed_{name}": feed_ratio(name) for name in ("net_margin", "roe")},
    }
    incoming = checkpoint(
        to_stored_types(merges.last_reports(reports).withColumns(lineage_columns))
    )
    existing = table.read(_report_lineage_schema(), table.parts_of(incoming)).fillna(
        {"deliveries": 0, "was_stored": True}
    )
    if not existing.filter(col("batch_id") == batch_id).isEmpty():
        return
    upserts = last_per_key(
        union_by_name([existing.join(incoming, STATEMENT_KEY, "left_semi"), incoming]),
        STATEMENT_KEY,
        merges.ingestion_order(),
        deliveries=F.sum("deliveries"),
        was_stored=count_if("was_stored") > 0,
        batch_id=F.max("batch_id"),
    )
    merged = merges.filter_new_rows(existing, incoming, STATEMENT_KEY).unionByName(
        upserts.select(*existing.columns)
    )
    table.replace_parts(with_derived_metrics(merged, stored_ratio))


def read_streamed_reports(warehouse: Tables) -> DataFrame:
    """Read the reports delivered by a stream, including their lineage columns."""
    return (
        warehouse.versioned("financial_statements")
        .read(_report_lineage_schema())
        .filter("deliveries > 0")
    )


def _report_lineage_schema() -> StructType:
    return StructType(
        [*TABLES["financial_statements"], *StructType.fromDDL(REPORT_LINEAGE_DDL)]
    )
