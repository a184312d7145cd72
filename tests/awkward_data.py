"""A small synthetic dataset with edge cases for every query."""

import json
import random
from datetime import date
from decimal import Decimal
from itertools import accumulate, count

from tests.helpers import bars, make_feed_row, nightly_run_time, report, weekdays
from tickerloom.schemas import LINE_ITEMS, VENDOR_COLUMNS

NAN, INFINITY = float("nan"), float("inf")
SESSIONS = 800

# Includes symbols that differ only in case or whitespace, or that need quoting.
TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    'B,"B',
    "C\nC",
    "Ünï😀",
    "D'D",
    "TWIN1",
    "TWIN2",
    "HUGE",
    "PENNY",
    "FLAT",
]

# Series lengths on both sides of every warm-up period boundary.
SHORT_LENGTHS = [1, 2, 5, 6, 11, 12, 19, 20, 49, 50, 62, 63, 251, 252, 253, 314, 315]

TEXTS = [
    None,
    "",
    "plain",
    " padded ",
    'quote " and \\ slash, comma',
    "two\r\nlines",
    "商会 😀",
    "x" * 256,
]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2021-02-30",
    "2021-3-4",
    "2021-03-04T00:00:00",
    "2021-03-04 25:00:00",
]
DATE_ENDINGS = [
    "",
    " 00:00:00",
    " 00:00:00-05:00",
    " 00:00:00+09:00",
    " 23:30:00-00:30",
]
BAD_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '[{"longName": "In a list"}]',
    '{"longName": "Cut o',
    "{} junk",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng, row_ids = random.Random(seed), count(1)
    tracked = [*TICKERS[2:], "S6", "S252", "GHOST"]
    companies = [
        {
            "ticker": ticker,
            "last_updated": nightly_run_time(2),
            "sector": rng.choice([None, "Tech", "tech", "Tech ", "Food"]),
        }
        | {
            name: rng.choice(TEXTS)
            for name in ("name", "industry", "website", "description")
        }
        for ticker in [*TICKERS[:-2], "S6", "IDLE"]
    ]
    return {
        "companies": companies,
        "stock_prices": _generate_prices(rng),
        "financial_statements": _generate_statements(rng),
        "tracked_tickers": [
            {"ticker": t, "is_bank": t.startswith("TWIN")}
            for t in [*tracked, *tracked[:3]]
        ],
        "signal_scores": _with_duplicates(rng, _generate_signals(rng, row_ids)),
        "scenario_draws": [
            {
                "draw_id": draw_id,
                "z": (
                    rng.choice([NAN, INFINITY, 9.0])
                    if draw_id % 97 == 0
                    else round(rng.gauss(), 2)
                ),
            }
            for draw_id in rng.sample(range(9000), 5600)
        ],
        "raw_profiles": _generate_skewed_feed(
            rng, 90, lambda: {"payload": _random_payload(rng)}
        ),
        "raw_prices": _with_duplicates(
            rng, _generate_skewed_feed(rng, 2500, lambda: _random_raw_bar(rng))
        ),
        "raw_statement_cells": _with_duplicates(
            rng, _generate_skewed_feed(rng, 2500, lambda: _random_statement_cell(rng))
        ),
        "raw_financials": _generate_skewed_feed(
            rng,
            150,
            lambda: _random_raw_report(rng, lacking="total_operating_expenses"),
        ),
        "raw_financials_quarterly": _generate_skewed_feed(
            rng, 150, lambda: _random_raw_report(rng, lacking="ebitda")
        ),
    }


def _generate_prices(rng: random.Random) -> list[dict]:
    def random_closes(length: int, start: str, tick: str) -> list[Decimal]:
        """Generate a random walk in whole ticks so that averages and returns hit thresholds exactly."""
        steps = [rng.choice([-2, -1, -1, 0, 0, 1, 1, 2]) for _ in range(length)]
        return [
            abs(Decimal(start) + Decimal(tick) * total) for total in accumulate(steps)
        ]

    def make_series(ticker: str, closes: list, skip: int = 0) -> list[dict]:
        return bars(
            ticker,
            closes,
            skip,
            [rng.choice([0, 100, 100, 120, 180]) * 10**8 for _ in closes],
        )

    shared_bars = make_series("TWIN1", random_closes(SESSIONS, "40", "0.5"))
    stale_closes = random_closes(SESSIONS, "20", "0.1")
    stale_closes[300:380] = [stale_closes[299]] * 80
    dirty_bars = [
        *(
            bar
            for ticker in TICKERS[:4]
            for bar in make_series(ticker, random_closes(SESSIONS, "20", "0.25"))
        ),
        *make_series(TICKERS[4], stale_closes),
        *make_series(TICKERS[5], random_closes(450, "100", "1")),
        *make_series(TICKERS[6], random_closes(400, "100", "1"), skip=SESSIONS - 400),
        *make_series("HUGE", random_closes(SESSIONS, "50000000.0001", "500000")),
        *make_series("PENNY", random_closes(SESSIONS, "0.0030", "0.0001")),
    ]
    for bar in rng.sample(dirty_bars, 150):
        bar[rng.choice(["open", "high", "low", "close", "adj_close", "volume"])] = (
            rng.choice([None, None, 0])
        )
    return [
        *(bar for bar in dirty_bars if rng.random() > 0.01),
        *shared_bars,
        *(bar | {"ticker": "TWIN2"} for bar in shared_bars),
        *bars("FLAT", ["12.34"] * SESSIONS, volumes=[0] * SESSIONS),
        *bars("VOID", [None] * 30),
        *bars("NEGATIVE", [None, -1, -2, 0, -3, -1, -2, -4]),
        *(
            bar
            for n in SHORT_LENGTHS
            for bar in make_series(
                f"S{n}", random_closes(n, "60", "0.5"), skip=SESSIONS - n
            )
        ),
    ]


def _generate_statements(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        0,
        "0.01",
        "-0.4",
        1,
        2,
        "999.5",
        999_999,
        -1250,
        20_000,
        40_001,
        10**9,
        1.25e12,
        -9e17,
    ]
    eps_values = [None, 0, "0.0001", -8, "2.5"]
    reports = [
        {"ticker": ticker, "report_date": date(year, 12, 31), "period": period}
        | {
            item: rng.choice(eps_values if item.endswith("_eps") else amounts)
            for item in LINE_ITEMS
        }
        for ticker in [*TICKERS, "ORPHAN"]
        for year in range(2018, 2022)
        for period in ("FY", "Q", "fy")
        if ticker != "TWIN2"
    ]
    # Debt-to-equity ratios just below, at and well above the boundary for rounding to more than 2.
    reports += [
        report(ticker, 2022, total_liabilities=debt, total_equity=20_000)
        for ticker, debt in [("AAA", "40000.99"), ("aaa", 40_001), ("TWIN1", 10**9)]
    ]
    return reports + [
        row | {"ticker": "TWIN2"} for row in reports if row["ticker"] == "TWIN1"
    ]


def _generate_signals(rng: random.Random, row_ids) -> list[dict]:
    days = weekdays(SESSIONS)[399::21]
    scores = [None, NAN, INFINITY, 0.0, -1.0, -2.0, -3.0, -4.0, 0.25, 0.25, 3.0]
    return [
        {"row_id": next(row_ids), "ticker": rng.choice([*TICKERS, "GHOST"])}
        | {"date": rng.choice(days), "score": rng.choice(scores)}
        for _ in range(300)
    ]


def _generate_skewed_feed(rng: random.Random, n_rows: int, make_columns) -> list[dict]:
    """Generate feed rows in random order, with about a third belonging to one hot ticker."""
    tickers = [*TICKERS, "NEW", "NEWER", None, *["HUGE"] * 7]
    row_ids = rng.sample(range(-20, n_rows), n_rows)
    return [
        make_feed_row(row_id, rng.choice(tickers), rng.randint(1, 3), **make_columns())
        for row_id in row_ids
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_date_string(rng: random.Random, days: list) -> str | None:
    return (
        rng.choice(BAD_DATES)
        if rng.random() < 0.1
        else f"{rng.choice(days)}{rng.choice(DATE_ENDINGS)}"
    )


def _random_amount(rng: random.Random) -> float | None:
    edge_cases = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -3.5,
        2.675,
        1.00005,
        999999.99995,
        1e11,
        4e19,
    ]
    return rng.choice(edge_cases) if rng.random() < 0.3 else rng.uniform(1, 500)


def _random_payload(rng: random.Random) -> str | None:
    keys = [
        "longName",
        "sector",
        "industry",
        "country",
        "website",
        "longBusinessSummary",
        "currency",
        "LONGNAME",
    ]
    profile = {key: rng.choice(TEXTS) for key in keys if rng.random() < 0.8} | {
        "parent": {"longName": "Nested"}
    }
    return (
        rng.choice(BAD_PAYLOADS)
        if rng.random() < 0.4
        else json.dumps(profile, ensure_ascii=rng.random() < 0.5)
    )


def _random_raw_bar(rng: random.Random) -> dict:
    quotes = {
        name: _random_amount(rng)
        for name in ("open", "high", "low", "close", "dividends")
    }
    return quotes | {
        "date": _random_date_string(rng, weekdays(90, SESSIONS - 20)),
        "volume": rng.choice([None, 2**40]),
    }


def _random_period_end(rng: random.Random) -> dict:
    period = rng.choice(["FY", "FY", "FY", "Q", "Q", "Q", None])
    return {
        "date": _random_date_string(rng, ["2021-12-31", "2022-12-31"]),
        "report_period": period,
    }


def _random_statement_cell(rng: random.Random) -> dict:
    labels = [
        "Total Revenue",
        "total revenue",
        "Net Income",
        "Minority Interest",
        "Inventory",
        "R.&`D",
        None,
    ]
    sheet = rng.choice(
        ["income", "income", "income", "balance", "cashflow", "Income", None]
    )
    return _random_period_end(rng) | {
        "sheet": sheet,
        "label": rng.choice(labels),
        "amount": _random_amount(rng),
    }


def _random_raw_report(rng: random.Random, lacking: str) -> dict:
    missing_columns = ("accounts_receivable", "common_stock", lacking)
    columns = [
        name
        for names in VENDOR_COLUMNS.values()
        for name in names
        if name not in missing_columns
    ]
    return _random_period_end(rng) | {name: _random_amount(rng) for name in columns}
