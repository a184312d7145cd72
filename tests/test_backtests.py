from datetime import date

import pandas as pd
import pytest

from tests.helpers import (
    FIRST_DAY,
    bars,
    make_dataframe,
    collect_rows,
    values,
    weekdays,
)
from tickerloom.operators import features
from tickerloom.operators.performance import performance_stats, rolling_sharpe
from tickerloom.operators.portfolio import Backtest, Strategy
from tickerloom.plans import backtests

DAYS = weekdays(760)


@pytest.fixture(scope="module")
def small_backtest(spark):
    """Return a two-position backtest and its holdings.

    There are three two-day holding periods and a final one-day period. Full turnover costs 10%.
    """
    prices = bars("A", [10, 11, 12, 12, 6, 6, 6, 9]) + bars(
        "B", [30, 30, 15, None, None, 20, 20, 20]
    )
    backtest = Backtest(
        make_dataframe(spark, "stock_prices", prices),
        Strategy(FIRST_DAY, 2, places=2, round_trip_cost=0.1),
    )
    scores = [
        ("A", 0, 1),
        ("B", 0, 1),
        ("C", 0, 0.5),
        ("A", 3, 0),
        ("B", 4, -1),
        ("C", 4, -1),
        ("C", 6, 2),
    ]
    signals = [
        {"row_id": n, "ticker": t, "date": DAYS[day], "score": s}
        for n, (t, day, s) in enumerate(scores)
    ]
    return backtest, backtest.holdings(
        backtest.scores_from(make_dataframe(spark, "signal_scores", signals))
    )


def test_period_returns_match_manual_calculation(small_backtest):
    backtest, holdings_df = small_backtest

    trades = collect_rows(backtest.trades(holdings_df), "rebal_date")

    assert values(trades, "exit_date") == [DAYS[2], DAYS[4], DAYS[6], DAYS[7]]
    assert values(trades, "long_tickers") == [["A", "B"], ["A", "B"], [], ["C"]]
    assert values(trades, "cash_weight", "turnover") == [
        (0, 1),
        (0, 0),
        (1, 1),
        (0.5, 1),
    ]
    assert values(trades, "strat_ret") == pytest.approx([-0.25, -0.5, -0.1, None])
    assert values(trades, "bm_ret") == pytest.approx([-0.15, -0.25, 0, 0.25])


def test_daily_values_match_manual_calculation(small_backtest):
    backtest, holdings_df = small_backtest

    daily_df = backtest.daily_values(holdings_df)
    gross = collect_rows(daily_df, "date")
    net = collect_rows(backtest.net_daily_values(holdings_df), "date")

    assert values(gross, "strat_nav") == pytest.approx(
        [20.5 / 20, 13.5 / 20, 12 / 20, 0.3, 0.3, 0.3, 0.3]
    )
    assert values(gross, "strat_drawdown")[:2] == pytest.approx([0, 13.5 / 20.5 - 1])
    assert values(net, "strat_nav") == pytest.approx(
        [0.95, 0.75, 0.75, 0.5625, 0.50625, 0.50625, 0.455625]
    )
    assert (
        values(collect_rows(performance_stats(daily_df)), "n_obs", "sharpe")
        == [(7, None)] * 2
    )


def test_insufficient_price_history_is_logged(spark, data, caplog):
    assert backtests.walk_forward_backtest(
        spark, data(stock_prices=bars("A", [5] * 300))
    ).isEmpty()
    assert "too short for any holding period" in caplog.text


@pytest.mark.parametrize(
    "period_count, window_size, filled", [(4, None, 0), (5, 4, 2), (25, 5, 21)]
)
def test_sharpe_window_grows_with_period_count(
    spark, period_count, window_size, filled
):
    rebalance_dates = [date(2000 + i, 1, 1) for i in range(period_count)]
    trades_df = spark.createDataFrame(
        pd.DataFrame(
            {
                "rebal_date": rebalance_dates,
                "strat_ret": range(period_count),
                "bm_ret": 0.0,
            }
        )
    )

    ratios = collect_rows(rolling_sharpe(trades_df))

    assert values(ratios, "window_size") == (
        [window_size] * period_count if window_size else []
    )
    assert sum(row["strat_sharpe"] is not None for row in ratios) == filled
