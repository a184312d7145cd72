"""Pivot a vendor's label-by-date statement matrices into one wide row per report."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    when,
)

from tickerloom.functions.numeric import finite
from tickerloom.operators.keys import last_per_key

DOWNLOAD_KEY = ["run_at", "ticker", "report_period"]
REPORT_KEY = [*DOWNLOAD_KEY, "date"]

# The three sheets of a download, mapped to the suffixes used to resolve name collisions.
SHEET_SUFFIXES = {"income": "_inc", "balance": "_bal", "cashflow": "_cf"}

# Columns that are always in the output schema, so consumers can rely on them whichever labels a nightly load contains.
STANDARD_NAMES = """
    total_revenue cost_of_revenue gross_profit operating_expense operating_income pretax_income net_income
    ebitda basic_eps diluted_eps interest_expense total_assets current_assets cash_and_cash_equivalents
    accounts_receivable net_receivables inventory total_liabilities_net_minority_interest
    current_liabilities accounts_payable current_debt long_term_debt stockholders_equity common_stock
    retained_earnings operating_cash_flow capital_expenditure minority_interest minority_interest_inc
    minority_interest_bal net_income_cf inventory_cf
""".split()

# A company's three sheets have at most a few hundred distinct labels.
MAX_NAMES_PER_TICKER = 1000


def assemble_reports(raw_cells: DataFrame) -> DataFrame:
    """Return one row per download and income sheet date string, with ``amounts`` as a name-to-amount map.

    Downloads missing any of the three sheets are dropped. Cells are deduplicated first, keeping the
    last one ingested, so a window partition never holds more than one matrix.
    """
    cells = (
        raw_cells.dropna(subset=[*REPORT_KEY, "label"])
        .filter(col("sheet").isin(*SHEET_SUFFIXES))
        .selectExpr(
            *REPORT_KEY,
            "sheet",
            "replace(lower(label), ' ', '_') AS name",
            "row_id",
            "amount",
        )
    )
    deduplicated_cells = last_per_key(
        cells, [*REPORT_KEY, "sheet", "name"], "row_id"
    ).repartition(*DOWNLOAD_KEY)
    line_items = (
        _with_unique_names(deduplicated_cells)
        .groupBy(*REPORT_KEY, "name")
        .agg(
            finite(max_by("amount", "row_id")).alias("amount"),
            *(bool_or(col("sheet") == sheet).alias(sheet) for sheet in SHEET_SUFFIXES),
        )
    )
    reports = line_items.groupBy(*REPORT_KEY).agg(
        map_from_entries(collect_list(struct("name", "amount"))).alias("amounts"),
        *(bool_or(sheet).alias(sheet) for sheet in SHEET_SUFFIXES),
    )
    has_all_sheets = least(
        *(
            bool_or(sheet).over(Window.partitionBy(*DOWNLOAD_KEY))
            for sheet in SHEET_SUFFIXES
        )
    )
    return (
        reports.withColumn("is_complete", has_all_sheets)
        .filter("is_complete AND income")
        .select(*REPORT_KEY, "amounts")
    )


def _with_unique_names(cells: DataFrame) -> DataFrame:
    """Suffix names shared by the income and balance sheets, then cash flow names that still collide."""
    is_cashflow = col("sheet") == "cashflow"
    suffix = create_map(
        *(lit(text) for pair in SHEET_SUFFIXES.items() for text in pair)
    )[col("sheet")]

    def name_appears_in(*sheets: str) -> Column:
        return bool_or(col("sheet").isin(*sheets)).over(
            Window.partitionBy(*DOWNLOAD_KEY, "name")
        )

    def add_suffix_if(condition: Column) -> Column:
        return when(condition, concat("name", suffix)).otherwise(col("name"))

    is_shared = ~is_cashflow & name_appears_in("income") & name_appears_in("balance")
    has_collision = (is_cashflow & name_appears_in("income", "balance")) | col(
        "name"
    ).isin(*REPORT_KEY, "")
    return cells.withColumn("name", add_suffix_if(is_shared)).withColumn(
        "name", add_suffix_if(has_collision)
    )


def discover_column_names(reports: DataFrame) -> tuple[list[str], bool]:
    """Return the pivot column names, standard ones first, and whether they cover every name in the data.

    A ticker with implausibly many names is treated as a bad download and contributes no columns. If Spark's
    pivot limit is exceeded, the names used by the fewest tickers are also excluded.
    """
    limit = int(reports.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    name_counts = (
        reports.select("ticker", explode(map_keys("amounts")).alias("name"))
        .filter(~col("name").isin(STANDARD_NAMES))
        .distinct()
        .withColumn(
            "is_plausible",
            count("*").over(Window.partitionBy("ticker")) <= MAX_NAMES_PER_TICKER,
        )
        .groupBy("name")
        .agg(count_if("is_plausible").alias("users"))
        .orderBy(desc("users"), "name")
        .take(limit + 1)
    )
    extra_names = sorted(name for name, n_tickers in name_counts[:limit] if n_tickers)
    return STANDARD_NAMES + extra_names, len(extra_names) == len(name_counts)


def unmapped_amounts(reports: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row for each amount that ``pivot_amounts`` would omit given ``names``."""
    return reports.select(
        *REPORT_KEY, explode("amounts").alias("name", "amount")
    ).filter(~col("name").isin(*names))


def pivot_amounts(
    reports: DataFrame, names: Sequence[str] = STANDARD_NAMES
) -> DataFrame:
    """Pivot the ``amounts`` map of assembled reports into one double column per name."""
    amounts = col("amounts")
    return reports.select(*REPORT_KEY, *(amounts[name].alias(name) for name in names))


def pivot_amounts_with_aliases(
    reports: DataFrame, aliases: Iterable[Sequence[str]]
) -> DataFrame:
    """Pivot the ``amounts`` map of assembled reports into one column per alias list, named after its first alias.

    Labels vary between companies, so each column takes the first non-null amount among its aliases.
    """
    amounts = col("amounts")
    columns = (
        coalesce(*(amounts[name] for name in names)).alias(names[0])
        for names in aliases
    )
    return reports.select(*REPORT_KEY, *columns)
