"""Per-ticker time series operations on the price panel, including trailing windows and as-of lookups.

The stored prices have one row per ticker and date, so series length is bounded by the calendar: about
252 bars a year. Data volume grows with the number of tickers, so work is partitioned by ticker.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    row_number,
    struct,
    when,
)

from tickerloom.functions.numeric import SESSIONS_PER_YEAR, to_ticks
from tickerloom.functions.windows import (
    lag_by_ticker,
    lead_by_ticker,
    date_desc_window,
    date_asc_window,
)
from tickerloom.sizing import task_count


def filter_latest_date(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Filter to the latest date in ``df``, or in ``calendar`` if given. Stale tickers are excluded."""
    max_date = (df if calendar is None else calendar).agg(F.max("date"))
    return df.filter(col("date") == max_date.scalar())


def get_latest_rows(prices: DataFrame, limit: int) -> DataFrame:
    """Return each ticker's latest rows, ranked by ``recency`` from 1. Spark applies the limit before the shuffle."""
    return prices.withColumn("recency", row_number().over(date_desc_window())).filter(
        col("recency") <= limit
    )


def repartition_by_ticker(df: DataFrame, sizing_factor: int = 1) -> DataFrame:
    """Repartition by ticker using ``sizing.task_count``, so more tickers produce more tasks rather than larger ones.

    The partition count is explicit because adaptive query execution sizes partitions by bytes, and would
    coalesce compute-intensive work, such as model fitting, into too few tasks.
    """
    return df.repartition(task_count(df, sizing_factor), "ticker")


def prepare_price_bars(prices: DataFrame, sizing_factor: int = 1) -> DataFrame:
    """Keep rows with a positive adjusted close and apply ``repartition_by_ticker`` for all downstream windows.

    Adds ``ticks`` (the adjusted close as an integer), ``bar`` (the 1-based row number), ``change``
    (in ticks) and ``returns_1d`` since the previous bar, and ``next_date``.
    """
    bars = repartition_by_ticker(
        prices.filter("adj_close > 0").withColumn("ticks", to_ticks(col("adj_close"))),
        sizing_factor,
    )
    window_cols = {
        "bar": row_number().over(date_asc_window()),
        "change": col("ticks") - lag_by_ticker("ticks"),
        "next_date": lead_by_ticker("date"),
    }
    return bars.withColumns(window_cols).withColumn(
        "returns_1d", expr("change / (ticks - change)")
    )


def is_latest_bar() -> Column:
    """Return true for a ticker's last bar."""
    return col("next_date").isNull()


def is_month_end() -> Column:
    """Return true for a ticker's last bar in each calendar month."""
    return expr("next_date IS NULL OR next_date > last_day(date)")


def match_as_of_dates(dates: Sequence[date]) -> Column:
    """Return the subset of the sorted ``dates`` as of which a row is its ticker's latest. Requires ``next_date``.

    This is an as-of join against a short schedule, implemented as a binary search to avoid a shuffle.
    """

    def build_search_sql(date_col: str, low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left = build_search_sql(date_col, low, mid)
        right = build_search_sql(date_col, mid + 1, high)
        return f"if({date_col} <= DATE'{dates[mid]}', {left}, {right})"

    start, end = (
        build_search_sql(date_col, 0, len(dates)) for date_col in ("date", "next_date")
    )
    date_literals = ", ".join(f"'{day}'" for day in dates)
    return expr(
        f"slice(cast(array({date_literals}) AS array<date>), {start} + 1, {end} - {start})"
    )


def as_of(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each ticker's latest row as of each ``rebal_date`` in ``dates``, with no staleness limit."""
    return df.withColumn("rebal_date", explode(match_as_of_dates(dates)))


def trailing_windows(
    bars: DataFrame,
    condition: Column,
    length: int | None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per bar matching ``condition``, with a ``window`` array of trailing ticks, oldest first.

    A window holds up to ``length`` bars, or the full history to date if ``length`` is None. Besides
    ``ticker``, ``date`` and ``bar``, only the columns in ``keep_cols`` are kept.
    """
    series = bars.groupBy("ticker").agg(
        expr(
            "sort_array(collect_list(struct(bar, double(ticks) AS ticks))).ticks AS history"
        ),
        collect_list(when(condition, struct("date", "bar", *keep_cols))).alias("stops"),
    )
    size = "bar" if length is None else f"least(bar, {length})"
    return series.select("ticker", "history", inline("stops")).selectExpr(
        "ticker",
        "date",
        "bar",
        *keep_cols,
        f"slice(history, bar - {size} + 1, {size}) AS window",
    )


def window_tail(length: int) -> Column:
    """Return the last ``length`` elements of ``window``, so that several models can share one longer window."""
    return expr(f"slice(window, greatest(size(window) - {length}, 0) + 1, {length})")


def latest_windows(
    bars: DataFrame,
    length: int | None,
    min_bars: int = 1,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Build ``trailing_windows`` at the latest bar of each ticker with at least ``min_bars`` bars."""
    return trailing_windows(
        bars, is_latest_bar() & (col("bar") >= min_bars), length, keep_cols
    )


def latest_windows_from_prices(
    prices: DataFrame, length: int, min_bars: int = 1
) -> DataFrame:
    """Like ``latest_windows``, but drop older bars before the shuffle, so ``bar`` is capped at ``length``."""
    bars = prices.filter("adj_close > 0").select(
        "ticker", "date", to_ticks(col("adj_close")).alias("ticks")
    )
    windows = (
        get_latest_rows(bars, length)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("date"),
            count("*").alias("bar"),
            expr(
                "sort_array(collect_list(struct(date, double(ticks) AS ticks))).ticks AS window"
            ),
        )
    )
    return windows.filter(col("bar") >= min_bars)


def windows_as_of(
    bars: DataFrame, dates: Sequence[date], length: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``trailing_windows`` as of ``dates``, listing each window's matching dates in ``rebal_dates``.

    A ticker needs a year of bars by the as-of date. A ticker that has stopped trading has a single
    window for all later dates, so it is scored only once.
    """
    is_eligible = expr(f"bar >= {SESSIONS_PER_YEAR} AND array_size(rebal_dates) > 0")
    return trailing_windows(
        bars.withColumn("rebal_dates", match_as_of_dates(dates)),
        is_eligible,
        length,
        ["rebal_dates", *keep_cols],
    )


def explode_rebalance_dates(scores: DataFrame, *columns: str) -> DataFrame:
    """Explode rows derived from ``windows_as_of`` into one row per rebalance date, keeping ``columns``."""
    return scores.selectExpr(
        "explode(rebal_dates) AS rebal_date", "ticker", "date AS bar_date", *columns
    )
