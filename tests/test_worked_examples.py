"""Small test cases with ties and nulls. Expected results were calculated by hand, not by a reference implementation."""

import math
import statistics
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from tests.helpers import (
    bars,
    collect_by_key,
    make_feed_row,
    report,
    collect_rows,
    values,
    weekdays,
)
from tickerloom.plans import backtests, dashboards, quality, reports


def test_price_signals(spark, data):
    prices = (
        bars("FLAT", [10] * 50)
        + bars("BOUNCE", [20] * 30 + [8, 12] * 10)
        + bars("RISEN", [5] * 30 + [12, 8] * 10)
    )
    prices += bars("SPIKE", [30] * 30 + [10] * 19 + [30, None])
    prices += bars("SHORT", [1] * 6) + bars("TINY", [1] * 5 + [None])

    signals = collect_by_key(
        dashboards.price_signals(spark, data(stock_prices=prices)), "ticker"
    )

    columns = "ma20 ma50 ma_signal cross_signal band_pct band_signal bullish_count bearish_count has_conflict".split()
    assert dict(zip(signals, values(signals.values(), *columns))) == {
        "FLAT": (10, 10, "bearish", None, 50, "bullish", 1, 1, True),
        "BOUNCE": (10, 16, "mixed", "death", 75, "neutral", 0, 1, False),
        "RISEN": (10, 7, "mixed", "golden", 25, "neutral", 1, 0, False),
        "SPIKE": (
            11,
            22.4,
            "bullish",
            "death",
            approx(50 + 25 * math.sqrt(19)),
            "bullish",
            2,
            1,
            True,
        ),
        "SHORT": (None, None, None, None, None, None, 0, 0, False),
    }
    assert values([signals["BOUNCE"]], "gap20_pct", "gap50_pct") == [(20, -25)]


def test_trailing_changes(spark, data):
    prices = bars("LONG", range(1, 301)) + bars("SHORT", [0, 1, 1, 1, 4, None, 5])

    rows = collect_rows(
        dashboards.trailing_changes(spark, data(stock_prices=prices)), "ticker"
    )

    long_changes, short_changes = values(
        rows, "change_1d_pct", "change_1m_pct", "change_3m_pct", "change_12m_pct"
    )
    assert long_changes == approx((100 / 299, 2000 / 280, 6200 / 238, 25100 / 49))
    assert short_changes == (25, None, None, None)


def test_trailing_12m_returns(spark, data):
    days = [date(2023, 2, 27), date(2023, 2, 28), date(2024, 2, 29)]
    closes = {
        "B": [1, 2, 3],
        "A": [9, 4, 6],
        "C": [1, 5, 4],
        "GAP": [1, None, 9],
        "NO_REPORT": [1, 1, 9],
    }
    prices = [
        {"ticker": t, "date": day, "close": c}
        for t, series in closes.items()
        for day, c in zip(days, series)
    ]
    data_dir = data(
        stock_prices=prices,
        financial_statements=[report(t, 2023, revenue=1) for t in [*"ABC", "GAP"]],
    )

    rows = collect_rows(dashboards.trailing_12m_returns(spark, data_dir), "ticker")

    assert values(rows, "ticker", "return_pct") == [("A", 50), ("B", 50), ("C", -20)]
    assert values(rows, "is_best", "is_worst") == [
        (True, False),
        (False, False),
        (False, True),
    ]


def test_company_briefs(spark, data):
    balance_sheet = {
        "total_liabilities": 60,
        "current_assets": 30,
        "current_liabilities": 20,
    }
    data_dir = data(
        companies=[{"ticker": "A", "name": "Acme", "sector": None}],
        tracked_tickers=[{"ticker": "A", "is_bank": False}] * 2
        + [{"ticker": "BANK", "is_bank": True}],
        stock_prices=bars("A", [8, None, 9, 10, None]),
        financial_statements=[
            report("A", 2022, revenue=80, net_income=-20),
            report("A", 2023, revenue=0, net_income=99),
            report(
                "A", 2024, revenue=100, net_income=-5, total_equity=0, **balance_sheet
            ),
            report(
                "BANK",
                2024,
                "Q",
                revenue=10,
                net_income=2,
                total_equity=40,
                **balance_sheet,
            ),
        ],
    )

    rows = collect_rows(dashboards.company_briefs(spark, data_dir), "ticker", "period")

    assert [tuple(row.values())[2:] for row in rows] == [
        (
            "Acme",
            None,
            True,
            date(2024, 12, 31),
            100,
            -5,
            -0.05,
            0,
            0,
            1.5,
            25,
            75,
            10,
            25,
        ),
        ("Acme", None, False, *[None] * 11),
        ("BANK", "Unknown", False, *[None] * 11),
        (
            "BANK",
            "Unknown",
            True,
            date(2024, 12, 31),
            10,
            2,
            0.2,
            0.05,
            1.5,
            *[None] * 5,
        ),
    ]


def test_period_growth(spark, data):
    statements = [
        report(
            "A", 2020, revenue=100, net_income=-10, total_equity=50, total_liabilities=0
        ),
        report("A", 2021, net_income=7),
        report(
            "A", 2022, revenue=200, net_income=-5, total_equity=0, total_liabilities=9
        ),
        report("A", 2021, "Q", revenue=1),
    ]

    rows = collect_rows(
        dashboards.period_growth(spark, data(financial_statements=statements)),
        "period",
        "report_date",
    )

    assert [tuple(row.values())[3:] for row in rows] == [
        (None, False, *[None] * 6),
        (date(2020, 12, 31), True, 100, 50, approx(75), None, None, None),
        (None, True, *[None] * 6),
    ]


@pytest.fixture
def sectors(data) -> str:
    sector_by_ticker = {"A": "Tech", "B": "Tech", "C": "tech", "D": None}
    return data(
        companies=[
            {"ticker": ticker, "sector": sector}
            for ticker, sector in sector_by_ticker.items()
        ],
        financial_statements=[
            report("A", 2023, revenue=9, total_assets=7),
            report("A", 2024, revenue=30, net_income=10, total_equity=0),
            report("A", 2025, "Q", revenue=999, net_income=999),
            report("B", 2025, revenue=30, net_income=0, total_equity=5),
            report(
                "C", 2024, revenue=20, net_income=-2, total_equity=16, total_assets=0
            ),
            report("D", 2024, revenue=50),
            report("STRAY", 2024, revenue=30, net_income=1),
        ],
    )


def test_sector_profitability(spark, sectors):
    assert [
        tuple(row.values())
        for row in collect_rows(reports.sector_profitability(spark, sectors))
    ] == [
        ("Tech", 2, Decimal("16.67"), 0, date(2025, 12, 31)),
        ("tech", 1, -10, -12.5, date(2024, 12, 31)),
        (None, 1, None, None, date(2024, 12, 31)),
    ]


def test_sector_share(spark, sectors):
    assert [
        tuple(row.values())
        for row in collect_rows(
            dashboards.sector_share(spark, sectors), "metric", "sector"
        )
    ] == [
        ("net_income", "Tech", 10, 125),
        ("net_income", "tech", -2, -25),
        ("revenue", "Tech", 60, 75),
        ("revenue", "tech", 20, 25),
        ("total_assets", "Tech", 7, 100),
    ]


def test_metric_leaders(spark, sectors):
    rows = collect_rows(dashboards.metric_leaders(spark, sectors), "metric", "rank")

    rankings = {
        "net_income": "A STRAY C",
        "revenue": "D A B STRAY C",
        "total_assets": "A",
        "total_equity": "C B",
    }
    expected = [
        (metric, rank, t)
        for metric, tickers in rankings.items()
        for rank, t in enumerate(tickers.split(), 1)
    ]
    assert values(rows, "metric", "rank", "ticker") == expected


@pytest.fixture
def gappy(data) -> str:
    null_bars = bars("a", [None], skip=5, volumes=[None])
    return data(
        stock_prices=bars("A", [None, 4, None, 0], volumes=[None, None, 7, None])
        + null_bars
    )


def test_fill_gaps(spark, gappy):
    rows = collect_rows(quality.fill_gaps(spark, gappy), "ticker", "date")

    assert values(rows, "close", "close_causal") == [
        (4, 0),
        (4, 4),
        (4, 4),
        (0, 0),
        (0, 0),
    ]
    assert values(rows, "volume", "volume_causal") == [
        (7, 0),
        (7, 0),
        (7, 7),
        (7, 7),
        (0, 0),
    ]


def test_panel_profile_and_balance(spark, gappy):
    profile = collect_by_key(quality.panel_profile(spark, gappy), "column_name")
    balance = collect_rows(quality.panel_balance(spark, gappy), "ticker")

    assert [profile[name]["null_count"] for name in ("ticker", "close", "volume")] == [
        0,
        3,
        4,
    ]
    assert {tuple(row.values())[2:] for row in profile.values()} == {
        (5, 8, 2, date(2019, 3, 4), date(2019, 3, 11))
    }
    assert values(balance, "bar_count", "bars_short", "is_balanced") == [
        (4, 0, False),
        (1, 3, False),
    ]


def test_price_volatility(spark, gappy):
    rows = collect_rows(reports.price_volatility(spark, gappy))

    assert [tuple(row.values()) for row in rows] == [
        ("A", 2, 2, 0, 4),
        ("a", None, None, None, None),
    ]


def test_moving_average_30(spark, data):
    prices = bars("A", range(1, 131)) + bars("B", [None, 6, *[None] * 30, 2])

    rows = collect_rows(reports.moving_average_30(spark, data(stock_prices=prices)))

    assert values(rows, "ma_30") == [close - 14.5 for close in range(130, 30, -1)] + [
        2,
        None,
        *[6] * 30,
        None,
    ]


def test_rule_score_backtest(spark, data):
    steps = np.arange(442)
    rising = np.round(100 * 1.002**steps, 4)
    falling = np.round(100 * 0.998**steps, 4)
    prices = (
        bars("UP2", rising)
        + bars("UP1", rising)
        + bars("DOWN", falling)
        + bars("YOUNG", rising[:100], skip=342)
    )
    data_dir = data(
        stock_prices=prices,
        scenario_draws=[{"draw_id": n, "z": z} for n, z in enumerate([-1.0, 0.0, 1.0])],
    )

    (period,) = collect_rows(backtests.rule_score_backtest(spark, data_dir))

    assert (period["rebal_date"], period["exit_date"]) == (
        weekdays(442)[378],
        weekdays(442)[441],
    )
    assert (period["scored_count"], period["long_tickers"], period["cash_weight"]) == (
        3,
        ["UP1", "UP2"],
        approx(0.6),
    )


def test_storage_type_violations(spark, data):
    invalid_bar = make_feed_row(
        1, None, open=math.nan, high=-math.inf, low=99_999_999_999.9999, close=1e11
    )
    data_dir = data(
        raw_prices=[invalid_bar, invalid_bar, make_feed_row(2, "A", close=0.123456789)],
        raw_financials=[
            make_feed_row(
                3,
                "A",
                basic_eps=999_999.99996,
                diluted_eps=999_999.9999,
                total_revenue=1e17,
            )
        ],
        raw_profiles=[
            make_feed_row(
                4,
                "A",
                payload=f'{{"longName": "{"😀" * 255}", "currency": "{"x" * 11}"}}',
            )
        ],
    )

    rows = collect_rows(
        quality.storage_type_violations(spark, data_dir), "row_id", "column_name"
    )

    assert values(rows, "row_id", "column_name", "reason") == [
        (1, "close", "overflow"),
        (1, "high", "infinite"),
        (1, "open", "nan"),
        (3, "basic_eps", "overflow"),
        (4, "currency", "too_long"),
    ]


def test_key_violations(spark, data):
    raw_dates = ["2026-01-05 00:00:00+09:00", "2026-01-04", "2026-01-05", "n/a", "n/a"]
    data_dir = data(
        companies=[{"ticker": "A"}],
        raw_profiles=[
            make_feed_row(n, ticker)
            for n, ticker in enumerate(["NEW", "NEW", "ONCE", None, None])
        ],
        raw_prices=[
            make_feed_row(n, "A", date=raw_date) for n, raw_date in enumerate(raw_dates)
        ],
        financial_statements=[report("A", 2025), report("a", 2025)],
    )

    assert [
        tuple(row.values())
        for row in collect_rows(quality.key_violations(spark, data_dir), "source_table")
    ] == [
        ("financial_statements", "a", "2025-12-31|FY", 1, False, True),
        ("raw_prices", "A", "2026-01-04", 2, True, False),
        ("raw_profiles", "NEW", "", 2, True, False),
    ]


def test_reconcile_prices(spark, data):
    days = [str(day) for day in weekdays(7)]
    feed = [
        make_feed_row(10 + n, "A", date=days[n], close=close)
        for n, close in enumerate([5, 6, 10.0001, 1, 1, 1], 1)
    ]
    feed += [make_feed_row(1, "A", date=days[3], close=99.0)]
    data_dir = data(
        stock_prices=bars("A", [10, 10, 10, 10, 0, None]) + bars("a", [1]),
        raw_prices=feed * 2,
    )

    assert [
        tuple(row.values())
        for row in collect_rows(quality.reconcile_prices(spark, data_dir), "ticker")
    ] == [
        ("A", 1, 1, 5, 3, 2, date(2019, 3, 5), date(2019, 3, 6), approx(0.55)),
        ("a", 1, 0, 0, 0, 0, None, None, None),
    ]
