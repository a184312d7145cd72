"""Walk-forward backtests of the library's own scores and of an external score history."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.formatting import format_month
from tickerloom.operators import forecasting, performance, risk, technical, walk_forward
from tickerloom.operators.portfolio import Backtest, Strategy
from tickerloom.operators.walk_forward import RefitSettings, RollingModels
from tickerloom.sources.tables import read_table
from tickerloom.steps import run_concurrently
from tickerloom.workspace import resolve_output_folder, materialize_parquet

log = logging.getLogger(__name__)


def _build_backtest(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> Backtest:
    return Backtest(read_table(spark, data_dir, "stock_prices"), strategy)


def _signal_holdings(spark: SparkSession, data_dir: str) -> tuple[Backtest, DataFrame]:
    backtest = _build_backtest(spark, data_dir)
    return backtest, backtest.holdings(
        backtest.scores_from(read_table(spark, data_dir, "signal_scores"))
    )


def rebalance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shared trading calendar into holding periods of 63 sessions."""
    return _build_backtest(spark, data_dir).periods.drop("days")


def technical_score_wf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's technical score on each rebalance date, using the walk-forward scoring rules."""
    backtest = _build_backtest(spark, data_dir)
    return technical.scores_as_of(backtest.prices, backtest.rebalance_dates)


def quant_score_wf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's risk metrics and score on each rebalance date."""
    backtest = _build_backtest(spark, data_dir)
    draws = read_table(spark, data_dir, "scenario_draws")
    return risk.scores_as_of(backtest.prices, draws, backtest.rebalance_dates)


def forecast_score_wf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's forecast score on each rebalance date, refitting the models as of that date."""
    backtest = _build_backtest(spark, data_dir)
    return forecasting.scores_as_of(backtest.prices, backtest.rebalance_dates)


def rolling_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refits: RefitSettings = RefitSettings(),
) -> DataFrame:
    """Refit both classifiers at every fourth rebalance, save them, and return the period-to-model schedule."""
    backtest = _build_backtest(spark, data_dir)
    models = RollingModels.fit(
        backtest.prices, backtest.rebalance_dates, refits, for_scoring=False
    )
    models.save(resolve_output_folder(spark, "models", out_dir))
    return models.schedule()


def point_in_time_scores(
    spark: SparkSession,
    data_dir: str,
    refits: RefitSettings = RefitSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute all four scores and their sum for each ticker on each rebalance date, without look-ahead.

    Pass the ``out_dir`` of ``rolling_models`` as ``model_dir`` to reuse saved models and train only missing ones.
    """
    backtest = _build_backtest(spark, data_dir)
    draws = read_table(spark, data_dir, "scenario_draws")
    return walk_forward.point_in_time_scores(
        backtest.prices, draws, backtest.rebalance_dates, refits, model_dir
    )


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-period holdings and returns for a portfolio selected by technical and risk scores only."""
    backtest = _build_backtest(spark, data_dir)
    draws = read_table(spark, data_dir, "scenario_draws")
    scores = walk_forward.series_scores(
        backtest.prices, draws, backtest.rebalance_dates, with_forecasts=False
    )
    return backtest.trades(
        backtest.holdings(
            scores.selectExpr("rebal_date", "ticker", "tech + quant AS score")
        )
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = Strategy(),
    refits: RefitSettings = RefitSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore all tickers each period on point-in-time data, hold the top-ranked, and compare with the benchmark.

    Writes the Parquet tables ``scores``, ``trades``, ``daily_values``, ``performance`` and
    ``period_summary``, and returns the trades. The ``trades`` table also has a year-month ``period_label``
    for charts. See ``point_in_time_scores`` for ``model_dir``.
    """
    backtest, out_dir = _build_backtest(
        spark, data_dir, strategy
    ), resolve_output_folder(spark, "backtest", out_dir)
    draws = read_table(spark, data_dir, "scenario_draws")

    def write(name: str, df: DataFrame) -> DataFrame:
        return materialize_parquet(df, f"{out_dir}/{name}")

    history = walk_forward.point_in_time_scores(
        backtest.prices, draws, backtest.rebalance_dates, refits, model_dir
    )
    scores = write("scores", history)
    trades = backtest.trades(
        backtest.holdings(scores.withColumnRenamed("composite", "score"))
    )
    trades = write(
        "trades", trades.withColumn("period_label", format_month(col("rebal_date")))
    ).drop("period_label")
    if trades.isEmpty():
        log.warning(
            "The price history is too short for any holding period; the outputs are empty."
        )
    daily_values = write("daily_values", backtest.daily_values(trades))
    summaries = {
        "performance": performance.performance_stats(daily_values, strategy),
        "period_summary": performance.period_summary(trades),
    }
    run_concurrently(
        spark, {name: partial(write, name, df) for name, df in summaries.items()}
    )
    return trades


def select_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five tickers with positive scores on each rebalance date; unfilled positions stay in cash."""
    _, holdings = _signal_holdings(spark, data_dir)
    return holdings


def selection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the external scores select each ticker for the portfolio."""
    return performance.selection_frequency(select_holdings(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-period returns for the external-score strategy (net of costs) and the market benchmark."""
    backtest, holdings = _signal_holdings(spark, data_dir)
    return backtest.trades(holdings).drop("scored_count")


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``period_returns`` into win rates, mean, best and worst returns, excess return, turnover and cost."""
    return performance.period_summary(period_returns(spark, data_dir))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling Sharpe ratios for the strategy and benchmark from ``period_returns``."""
    return performance.rolling_sharpe(period_returns(spark, data_dir))


def daily_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily NAV and drawdown for the external-score strategy, price-weighted and gross of costs."""
    backtest, holdings = _signal_holdings(spark, data_dir)
    return backtest.daily_values(holdings)


def daily_nav_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``daily_nav``, but equal-weighted at each rebalance and net of costs."""
    backtest, holdings = _signal_holdings(spark, data_dir)
    return backtest.net_daily_values(holdings)


def performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual return, volatility, risk-adjusted ratios, maximum drawdown and final equity from ``daily_nav``."""
    return performance.performance_stats(daily_nav(spark, data_dir))
