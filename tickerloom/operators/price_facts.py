"""Latest price metrics per ticker: trailing changes, moving averages, Bollinger Bands and their signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
)

from tickerloom.functions.numeric import TICKS_PER_UNIT, percent_change, to_ticks
from tickerloom.operators.keys import filter_by_tickers
from tickerloom.operators.ranking import highest, lowest
from tickerloom.operators.series import get_latest_rows
from tickerloom.workspace import checkpoint

# Lookback, in bars, for each trailing change.
CHANGE_LAGS = {"1d": 1, "1m": 20, "3m": 62, "12m": 251}
CHANGE_COLUMNS = [f"change_{horizon}_pct" for horizon in CHANGE_LAGS]

# Tickers with this many bars or fewer are excluded from the price facts.
INSUFFICIENT_BARS_THRESHOLD = 5

# Maps each signal column to its (bullish, bearish) values.
SIGNALS = {
    "ma_signal": ("bullish", "bearish"),
    "cross_signal": ("golden", "death"),
    "band_signal": ("bullish", "bearish"),
}


def summarize_recent_closes(
    prices: DataFrame, depth: int = max(CHANGE_LAGS.values()) + 1
) -> DataFrame:
    """Aggregate the latest ``depth`` non-null closes into one row per ticker, using ticks for exact arithmetic.

    ``base_*`` is the starting close of each trailing change, or the oldest close if the history is too short.
    """
    bars = get_latest_rows(
        prices.select("ticker", "date", "close").filter("close IS NOT NULL"), depth
    )
    agg_exprs = [
        "count(*) AS bar_count",
        "max(date) AS date",
        "min_by(close, recency) AS close",
        "min_by(ticks, recency) AS ticks",
        *(
            f"max_by(ticks, recency) FILTER (WHERE recency <= {n + 1}) AS base_{h}"
            for h, n in CHANGE_LAGS.items()
        ),
        *(
            f"if(count(*) >= {n}, sum(ticks) FILTER (WHERE recency <= {n}), NULL) AS sum_{n}"
            for n in (20, 50)
        ),
        "sum(cast(ticks AS decimal(15, 0)) * ticks) FILTER (WHERE recency <= 20) AS squares_20",
    ]
    return (
        bars.withColumn("ticks", to_ticks(col("close")))
        .groupBy("ticker")
        .agg(*map(expr, agg_exprs))
    )


def price_facts(close_summary: DataFrame) -> DataFrame:
    """Compute trailing changes, moving averages, band position and signals from ``summarize_recent_closes``.

    Signals use integer comparisons, so a close equal to an average is never treated as above it.
    """
    changes = {
        f"change_{horizon}_pct": expr(
            f"if(base_{horizon} > 0, (ticks - base_{horizon}) / base_{horizon} * 100, NULL)"
        )
        for horizon in CHANGE_LAGS
    }
    signal_counts = {
        f"{side}_count": sum(
            col(name).eqNullSafe(values[index]).cast("int")
            for name, values in SIGNALS.items()
        )
        for index, side in enumerate(("bullish", "bearish"))
    }
    return (
        close_summary.filter(col("bar_count") > INSUFFICIENT_BARS_THRESHOLD)
        .withColumns(changes | _moving_average_facts() | _bollinger_band_facts())
        .withColumns(signal_counts)
        .withColumn("has_conflict", expr("bullish_count > 0 AND bearish_count > 0"))
    )


def _moving_average_facts() -> dict[str, Column]:
    exprs = {f"ma{n}": f"sum_{n} / {n * TICKS_PER_UNIT}" for n in (20, 50)}
    exprs |= {
        f"gap{n}_pct": f"try_divide({n} * ticks - sum_{n}, sum_{n}) * 100"
        for n in (20, 50)
    }
    exprs["ma_signal"] = """
        CASE int(20 * ticks > sum_20) + int(50 * ticks > sum_50)
            WHEN 2 THEN 'bullish' WHEN 1 THEN 'mixed' WHEN 0 THEN 'bearish'
        END"""
    exprs["cross_signal"] = (
        "CASE sign(5 * sum_20 - 2 * sum_50) WHEN 1 THEN 'golden' WHEN -1 THEN 'death' END"
    )
    return {name: expr(formula) for name, formula in exprs.items()}


def _bollinger_band_facts() -> dict[str, Column]:
    """Build the Bollinger Band position and signal (20-bar mean, two population standard deviations).

    The close's z-score is deviation / sqrt(variance), with the two scaled by 20 and 400 to stay integers.
    The outer fifths of the band begin at an absolute z-score of 6/5.
    """
    deviation = expr("cast(20 * ticks - sum_20 AS decimal(17, 0))")
    variance = expr("20 * squares_20 - cast(sum_20 AS decimal(17, 0)) * sum_20")
    is_neutral = 25 * deviation * deviation < 36 * variance
    return {
        "band_pct": when(variance == 0, 50.0).otherwise(
            50 + 25 * deviation / sqrt(variance)
        ),
        "band_signal": when(is_neutral, "neutral")
        .when(deviation >= 0, "bullish")
        .when(deviation < 0, "bearish"),
    }


def trailing_returns(
    prices: DataFrame, tickers: DataFrame, months: int = 12
) -> DataFrame:
    """Compute returns for ``tickers`` over the table's last ``months`` calendar months; flag the best and worst."""
    start_date = prices.agg(add_months(F.max("date"), -months)).scalar()
    endpoints = (
        prices.filter(col("date") >= start_date)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("close", "date").alias("first_close"),
            max_by("close", "date").alias("last_close"),
        )
    )
    returns = checkpoint(
        filter_by_tickers(endpoints, tickers)
        .filter("first_date < last_date AND first_close > 0 AND last_close IS NOT NULL")
        .withColumn(
            "return_pct",
            percent_change(to_ticks(col("last_close")), to_ticks(col("first_close"))),
        )
    )
    extremes = returns.agg(
        struct(highest("return_pct").alias("best"), lowest("return_pct").alias("worst"))
    )
    return returns.withColumn("extremes", extremes.scalar()).selectExpr(
        *returns.columns,
        "ticker = extremes.best.ticker AS is_best",
        "ticker = extremes.worst.ticker AS is_worst",
    )
