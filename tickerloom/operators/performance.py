"""Backtest performance statistics. Inputs have one row per trading day or per holding period."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    stddev_samp,
    when,
)

from tickerloom.functions.numeric import EPSILON, RISK_FREE_RATE, SESSIONS_PER_YEAR
from tickerloom.operators.portfolio import SERIES_PREFIXES, Strategy
from tickerloom.workspace import checkpoint

# Minimum number of daily returns required to report statistics.
MIN_OBSERVATIONS = 10


def performance_stats(
    daily_values: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute return and risk statistics from ``daily_values``, with one row each for strategy and benchmark."""

    def aggregate_series(name: str, prefix: str) -> Column:
        return_col = f"{prefix}_ret"
        return F.expr(f"""
            struct(
                '{name}' AS series,
                count(*) AS n_obs,
                max_by({prefix}_nav, date) AS growth,
                stddev_samp({return_col}) * sqrt({SESSIONS_PER_YEAR}) AS volatility,
                stddev_samp(if({return_col} < 0, {return_col}, NULL)) * sqrt({SESSIONS_PER_YEAR}) AS downside,
                count_if({return_col} < 0) AS losses,
                count_if({return_col} > 0) AS wins,
                min({prefix}_drawdown) AS drawdown
            )""")

    annual_return = f"(pow(growth, {SESSIONS_PER_YEAR} / n_obs) - 1)"
    statistics = {
        "final_equity": f"{strategy.capital}D * growth",
        "ann_return": annual_return,
        "ann_volatility": "volatility",
        "sharpe": f"({annual_return} - {RISK_FREE_RATE}) / (volatility + {EPSILON})",
        "sortino": f"if(losses = 0, 0, ({annual_return} - {RISK_FREE_RATE}) / (downside + {EPSILON}))",
        "max_drawdown": "drawdown",
        "calmar": f"{annual_return} / ({EPSILON} - drawdown)",
        "win_rate": "wins / n_obs",
    }
    aggregated = daily_values.agg(
        array(*(aggregate_series(*series) for series in SERIES_PREFIXES.items())).alias(
            "both"
        )
    )
    return aggregated.select(inline("both")).selectExpr(
        "series",
        "n_obs",
        *(
            f"if(n_obs >= {MIN_OBSERVATIONS}, {expr}, NULL) AS {name}"
            for name, expr in statistics.items()
        ),
    )


def period_summary(trades: DataFrame) -> DataFrame:
    """Aggregate all holding periods into one row. A period with a null return is counted, but not as a win."""
    agg_exprs = [
        "count(*) AS period_count",
        *(
            f"try_divide(count_if({p}_ret > 0), count(*)) AS {p}_win_rate"
            for p in SERIES_PREFIXES.values()
        ),
        *(f"avg({p}_ret) AS avg_{p}_ret" for p in SERIES_PREFIXES.values()),
        "max(strat_ret) AS best_ret",
        "min(strat_ret) AS worst_ret",
        "avg(strat_ret - bm_ret) AS avg_excess_ret",
        "avg(turnover) AS avg_turnover",
        "avg(cost_drag) AS avg_cost_drag",
    ]
    return trades.selectExpr(*agg_exprs)


def rolling_sharpe(trades: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Compute annualised Sharpe ratios over a rolling window of one fifth of the periods (minimum four).

    The result is empty unless the number of periods exceeds the window size.
    """
    trades = checkpoint(trades)
    period_count = trades.count()
    window_size = max(4, period_count // 5)
    window = Window.orderBy("rebal_date").rowsBetween(
        1 - window_size, Window.currentRow
    )

    def sharpe_ratio(prefix: str) -> Column:
        return_col = f"{prefix}_ret"
        per_period = avg(return_col).over(window) / (
            stddev_samp(return_col).over(window) + EPSILON
        )
        annualised = per_period * math.sqrt(
            SESSIONS_PER_YEAR / strategy.holding_sessions
        )
        return when(count(return_col).over(window) == window_size, annualised).alias(
            f"{prefix}_sharpe"
        )

    ratios = trades.select(
        "rebal_date",
        lit(window_size).alias("window_size"),
        *map(sharpe_ratio, SERIES_PREFIXES.values()),
    )
    return ratios.filter(lit(period_count > window_size))


def selection_frequency(holdings: DataFrame) -> DataFrame:
    """Rank tickers by the number of periods held. Each period has few tickers, so the global window is small."""
    held_tickers = holdings.select(explode("long_tickers").alias("ticker"))
    counts = held_tickers.groupBy("ticker").agg(count("*").alias("periods_held"))
    return counts.withColumn(
        "rank", row_number().over(Window.orderBy(desc("periods_held"), "ticker"))
    )
