"""Compute portfolio holdings and returns from historical scores using joins and aggregations.

Holdings depend only on the scores for their rebalance date, so periods are computed independently.
Data that scales with the ticker count is aggregated in parallel first. Tables that are broadcast or
sorted in an unpartitioned window have one or two rows per trading day or period, so their size is
bounded by the calendar.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    get,
    lag,
    lit,
    product,
    row_number,
    size,
    sort_array,
    try_divide,
)

from tickerloom.functions.numeric import is_finite, relative_change, to_ticks
from tickerloom.functions.windows import lead_by_ticker
from tickerloom.operators.keys import last_per_key, union_by_name
from tickerloom.operators.series import as_of
from tickerloom.schemas import PRICE_KEY
from tickerloom.workspace import checkpoint

# Column prefixes of the two return series.
SERIES_PREFIXES = {"strategy": "strat", "benchmark": "bm"}


@dataclass(frozen=True)
class Strategy:
    """Rebalance every ``holding_sessions`` from ``start`` into the top ``places`` tickers above ``min_score``.

    ``round_trip_cost`` is the cost of full portfolio turnover: slippage and commission on entry and exit.
    """

    start: date = date(2020, 7, 1)
    holding_sessions: int = 63
    places: int = 5
    min_score: float = 0.0
    round_trip_cost: float = 0.003
    capital: float = 1_000_000.0


def valid_scores(signals: DataFrame) -> DataFrame:
    """Return the latest finite ``score`` per ticker and date, with the next scored date as ``next_date``."""
    finite_scores = signals.filter(is_finite(col("score")))
    return last_per_key(finite_scores, PRICE_KEY, "row_id").withColumn(
        "next_date", lead_by_ticker("date")
    )


@dataclass(frozen=True)
class Backtest:
    """Backtest of a strategy over the trading calendar derived from a price table."""

    prices: DataFrame
    strategy: Strategy = Strategy()

    @cached_property
    def periods(self) -> DataFrame:
        """The holding periods, each with its trading ``days`` from entry to exit. The last may be partial."""
        length = self.strategy.holding_sessions
        calendar = (
            self.prices.select("date")
            .distinct()
            .agg(sort_array(collect_list("date")).alias("calendar"))
        )
        return checkpoint(
            calendar.selectExpr(
                "calendar",
                f"explode(sequence(0, size(calendar), {length})) AS calendar_index",
            )
            .selectExpr(
                "calendar_index",
                f"slice(calendar, calendar_index + 1, {length + 1}) AS days",
            )
            .filter((size("days") > 1) & (get("days", 0) >= self.strategy.start))
            .selectExpr(
                "days[0] AS rebal_date",
                "row_number() OVER (ORDER BY calendar_index) - 1 AS period_index",
                "calendar_index",
                "element_at(days, -1) AS exit_date",
                "size(days) - 1 AS sessions",
                "days",
            )
        )

    @cached_property
    def boundaries(self) -> list[date]:
        """The rebalance dates and final exit date. There are few enough to inline as literals in query plans."""
        return sorted(
            {
                day
                for period in self.periods.select("rebal_date", "exit_date").collect()
                for day in period
            }
        )

    @property
    def rebalance_dates(self) -> list[date]:
        """The dates on which holdings are selected."""
        return self.boundaries[:-1]

    def scores_from(self, signals: DataFrame) -> DataFrame:
        """Return each ticker's latest external ``score`` as of each rebalance date."""
        return as_of(valid_scores(signals), self.rebalance_dates).select(
            "rebal_date", "ticker", "score"
        )

    def holdings(self, scores: DataFrame) -> DataFrame:
        """Select the ``long_tickers`` for each date from a table of ``rebal_date``, ``ticker`` and ``score``.

        Each task shuffles only its local top N rows and a count per date.
        """
        top_n = self.strategy.places
        scores = checkpoint(scores.select("rebal_date", "ticker", "score"))
        score_rank = row_number().over(
            Window.partitionBy("rebal_date").orderBy(desc("score"), "ticker")
        )
        ranked = scores.filter(col("score") > self.strategy.min_score).withColumn(
            "place", score_rank
        )
        combined = union_by_name(
            [
                ranked.filter(col("place") <= top_n).selectExpr(
                    "rebal_date", "struct(place, ticker) AS holding"
                ),
                scores.selectExpr("rebal_date", "1 AS scored"),
                self.periods.select("rebal_date", "exit_date"),
            ]
        )
        return (
            combined.groupBy("rebal_date")
            .agg(
                F.max("exit_date").alias("exit_date"),
                count("scored").alias("scored_count"),
                sort_array(collect_list("holding"))["ticker"].alias("long_tickers"),
                ((top_n - count("holding")) / top_n).alias("cash_weight"),
            )
            .filter("scored_count > 0 AND exit_date IS NOT NULL")
        )

    def trades(self, holdings: DataFrame) -> DataFrame:
        """Add turnover, transaction costs and equal-weighted strategy and benchmark returns to ``holdings``.

        A ticker missing its entry or exit price is excluded from the strategy's mean return and counts
        as 0 in the benchmark's, which covers every ticker in the price table.
        """
        holdings = checkpoint(self._with_costs(holdings))
        boundary_days = holdings.selectExpr(
            "rebal_date",
            "long_tickers",
            "explode(array(rebal_date, exit_date)) AS date",
        )
        ticker_returns = (
            self._quotes(boundary_days)
            .filter(col("date").isin(self.boundaries))
            .groupBy("rebal_date", "ticker", "is_held")
            .agg(
                relative_change(
                    expr("max(ticks) FILTER (WHERE date > rebal_date)"),
                    expr("max(ticks) FILTER (WHERE date = rebal_date)"),
                ).alias("gain")
            )
        )
        period_returns = ticker_returns.groupBy("rebal_date").agg(
            expr("avg(gain) FILTER (WHERE is_held) AS held_gain"),
            F.sum("gain").alias("total_gain"),
        )
        ticker_count = self.prices.agg(count_distinct("ticker")).scalar()
        return holdings.join(period_returns, "rebal_date", "left").select(
            *holdings.columns,
            expr(
                "if(size(long_tickers) = 0, 0, held_gain) * (1 - cash_weight) - cost_drag AS strat_ret"
            ),
            (coalesce("total_gain", lit(0.0)) / ticker_count).alias("bm_ret"),
        )

    def daily_values(self, holdings: DataFrame) -> DataFrame:
        """Compute price-weighted daily return, NAV and drawdown for strategy and benchmark, before costs."""
        days = self._days_held(holdings)
        levels = (
            self._quotes(days)
            .groupBy("rebal_date", "date")
            .agg(
                expr("avg(ticks) FILTER (WHERE is_held) AS strat_level"),
                expr("avg(ticks) AS bm_level"),
            )
        )
        returns = {
            "strat_ret": _daily_return("strat_level") * (1 - col("cash_weight")),
            "bm_ret": _daily_return("bm_level"),
        }
        return _compound_returns(
            days.join(levels, ["rebal_date", "date"], "left").withColumns(returns)
        )

    def net_daily_values(self, holdings: DataFrame) -> DataFrame:
        """Like ``daily_values``, but equal-weighted at entry, held until exit and net of costs.

        Only tickers with a price on the rebalance date are bought, and a position is valued at its
        last known price. Transaction costs are charged on the first day of each period.
        """
        days = self._days_held(self._with_costs(holdings))
        position_window = Window.partitionBy("rebal_date", "ticker").orderBy("date")
        entry_price = first(expr("if(date = rebal_date, ticks, NULL)")).over(
            position_window
        )
        daily_gain = (
            col("ticks") - coalesce(lag("ticks").over(position_window), "ticks")
        ) / entry_price
        daily_totals = (
            self._quotes(days)
            .withColumn("gain", daily_gain)
            .groupBy("rebal_date", "date")
            .agg(
                *(
                    expr(
                        f"{agg_func}(gain) FILTER (WHERE {condition}) AS {prefix}_{agg_func}"
                    )
                    for prefix, condition in (("strat", "is_held"), ("bm", "true"))
                    for agg_func in ("sum", "count")
                )
            )
        )

        def mean_cumulative_return(prefix: str) -> Column:
            window = Window.partitionBy("rebal_date").orderBy("date")
            mean_return = try_divide(
                F.sum(f"{prefix}_sum").over(window),
                first(f"{prefix}_count").over(window),
            )
            return coalesce(mean_return, lit(0.0))

        transaction_cost = expr("if(date > rebal_date, cost_drag, 0)")
        levels = {
            "strat_level": 1
            + mean_cumulative_return("strat") * (1 - col("cash_weight"))
            - transaction_cost,
            "bm_level": 1 + mean_cumulative_return("bm"),
        }
        daily_levels = days.join(
            daily_totals, ["rebal_date", "date"], "left"
        ).withColumns(levels)
        return _compound_returns(
            daily_levels.withColumns(
                {
                    f"{p}_ret": _daily_return(f"{p}_level")
                    for p in SERIES_PREFIXES.values()
                }
            )
        )

    def _with_costs(self, holdings: DataFrame) -> DataFrame:
        """Add turnover and costs. A position counts as traded unless its ticker is retained, even if it stays in cash."""
        previous_tickers = lag("long_tickers").over(Window.orderBy("rebal_date"))
        retained_count = coalesce(
            array_size(array_intersect("long_tickers", previous_tickers)), lit(0)
        )
        with_turnover = holdings.withColumn(
            "turnover", (self.strategy.places - retained_count) / self.strategy.places
        )
        return with_turnover.withColumn(
            "cost_drag", col("turnover") * self.strategy.round_trip_cost
        )

    def _days_held(self, holdings: DataFrame) -> DataFrame:
        """Explode each period into one row per trading day. Consecutive periods share the rebalance date."""
        holding_periods = holdings.join(
            broadcast(self.periods.select("rebal_date", "days")), "rebal_date"
        )
        return checkpoint(
            holding_periods.select(*holdings.columns, explode("days").alias("date"))
        )

    def _quotes(self, days: DataFrame) -> DataFrame:
        """Return every ticker's positive adjusted close on the given period days, with an ``is_held`` flag."""
        schedule = broadcast(days.select("date", "rebal_date", "long_tickers"))
        return (
            self.prices.filter("adj_close > 0")
            .join(schedule, "date")
            .select(
                "rebal_date",
                *PRICE_KEY,
                to_ticks(col("adj_close")).alias("ticks"),
                expr("array_contains(long_tickers, ticker) AS is_held"),
            )
        )


def _daily_return(level_col: str) -> Column:
    """Return the day-over-day relative change in ``level_col`` within a period, or 0 if either value is null."""
    previous_level = lag(level_col).over(
        Window.partitionBy("rebal_date").orderBy("date")
    )
    return coalesce(relative_change(col(level_col), previous_level), lit(0.0))


def _compound_returns(returns: DataFrame) -> DataFrame:
    """Compute NAV (base 1) and drawdown from its running peak, excluding each period's entry row."""
    cumulative_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes = SERIES_PREFIXES.values()
    return (
        returns.filter("date > rebal_date")
        .select("date", *(f"{p}_ret" for p in prefixes))
        .withColumns(
            {
                f"{p}_nav": product(1 + col(f"{p}_ret")).over(cumulative_window)
                for p in prefixes
            }
        )
        .withColumns(
            {
                f"{p}_drawdown": col(f"{p}_nav")
                / F.max(f"{p}_nav").over(cumulative_window)
                - 1
                for p in prefixes
            }
        )
    )
