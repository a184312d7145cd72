from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    read_csv_records,
    collect_by_key,
    append_to_table,
    make_feed_row,
    nightly_run_time,
    collect_rows,
    values,
    write_tables,
)
from tickerloom.plans import ingest, quality
from tickerloom.streaming import refresh

DAY = "2025-12-31"


def cells(
    ticker: str, *entries: tuple[str, str, float | None], run: int = 1
) -> list[dict]:
    return [
        make_feed_row(
            row_id,
            ticker,
            run,
            report_period="FY",
            date=DAY,
            sheet=sheet,
            label=label,
            amount=amount,
        )
        for row_id, (sheet, label, amount) in enumerate(
            entries, start=1000 * ord(ticker[0])
        )
    ]


def test_clean_companies_skips_malformed_profiles_and_keeps_first_valid(
    spark, data, out_dir
):
    # The malformed payloads are synthetic test data.
    malformed = [
        '{"longName": "Cut',
        "{'longName': 'x'}",
        '{"longName": "x"}]',
        "{},{}",
        '{"a": NaN}',
        "[{}]",
        None,
    ]
    malformed += [
        f'{{"longName": "x"}}{suffix}'
        for suffix in ("]} junk", '],"k":[1', ',"is_whole":true}', ',"k":1')
    ]
    payloads = [
        *malformed,
        '{"sector": "Caf\\u00e9, \\"Bar\\"\\n", "longname": "x"}',
        '{"longName": "Fuller"}',
    ]
    data_dir = data(
        raw_profiles=[
            make_feed_row(row_id, "A", payload=text)
            for row_id, text in enumerate(payloads)
        ]
    )

    (company,) = collect_rows(ingest.clean_companies(spark, data_dir, out_dir))

    assert (company["name"], company["sector"], company["website"]) == (
        None,
        'Café, "Bar"\n',
        "",
    )
    assert read_csv_records(f"{out_dir}/companies.csv") == [
        {name: text or "" for name, text in company.items()}
    ]


def test_clean_prices_preserves_source_adjusted_close(spark, data, out_dir):
    feed = [
        make_feed_row(
            1, "A", date="2026-01-05 00:00:00+09:00", close=10.0, adj_close=9.5
        ),
        make_feed_row(
            2, "A", date="2026-01-06 00:00:00-05:00", close=11.0, adj_close=None
        ),
    ]

    cleaned = collect_rows(
        ingest.clean_prices(spark, data(raw_prices=feed), out_dir), "row_id"
    )

    assert values(cleaned, "date", "adj_close") == [
        (date(2026, 1, 4), 9.5),
        (date(2026, 1, 6), None),
    ]
    assert values(read_csv_records(f"{out_dir}/stock_prices.csv"), "adj_close") == [
        "9.5",
        "",
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_falls_back_to_close_only_for_files_without_adjusted_close(
    spark, data, out_dir, order
):
    adjusted = [
        make_feed_row(1, "A", date=DAY, close=10.0, adj_close=5.0),
        make_feed_row(2, "B", date=DAY, close=7.0),
    ]
    first_batch, second_batch = [
        adjusted,
        [make_feed_row(3, "C", date=DAY, close=8.0)],
    ][::order]
    data_dir = data(raw_prices=first_batch)
    append_to_table(data_dir, "raw_prices", second_batch)

    for job in (ingest.clean_prices, refresh.stream_price_merge):
        assert values(
            collect_rows(job(spark, data_dir, out_dir), "ticker"), "adj_close"
        ) == [5, None, 8]


def test_missing_feed_is_skipped_and_missing_columns_get_defaults(
    spark, data, out_dir, caplog
):
    feed = [
        make_feed_row(
            1,
            "A",
            date=DAY,
            total_revenue=50.0,
            net_receivables=None,
            receivables=5.0,
            operating_income=9.0,
        )
    ]

    (statement,) = collect_rows(
        ingest.clean_statements(spark, data(raw_financials=feed), out_dir)
    )

    assert (statement["period"], statement["cogs"], statement["net_margin"]) == (
        "FY",
        0,
        0,
    )
    assert (
        statement["accounts_receivable"] is statement["interest_coverage_ratio"] is None
    )
    assert list(read_csv_records(f"{out_dir}/financial_statements.csv")[0]) == list(
        statement
    )
    assert "Skipping the feed raw_financials_quarterly" in caplog.text


def test_conflicting_labels_get_suffixes_and_all_labels_are_written(
    spark, data, out_dir
):
    complete_cells = cells(
        "A",
        *(
            (sheet, "Minority Interest", amount)
            for amount, sheet in enumerate(["income", "balance", "cashflow"])
        ),
        *(
            ("income", "Net Income", 4),
            ("cashflow", "Net Income", 5),
            ("balance", "Odd.`Label", 6),
        ),
        *(
            ("income", "Total Revenue", 7),
            ("income", "Total Revenue", None),
            ("income", "Date", 8),
        ),
    )
    no_cashflow_cells = cells(
        "B", ("income", "Net Income", 1), ("balance", "Only Here", 1)
    )

    (row,) = collect_rows(
        ingest.assemble_statements(
            spark, data(raw_statement_cells=complete_cells + no_cashflow_cells), out_dir
        )
    )
    (record,) = read_csv_records(f"{out_dir}/raw_financials.csv")

    assert [row[f"minority_interest{suffix}"] for suffix in ("_inc", "_bal", "")] == [
        0,
        1,
        2,
    ]
    assert (row["net_income"], row["net_income_cf"], row["total_revenue"]) == (
        4,
        5,
        None,
    )
    assert (record["odd.`label"], record["date"], record["date_inc"]) == (
        "6.0",
        DAY,
        "8.0",
    )
    assert read_csv_records(f"{out_dir}/raw_financials_quarterly.csv") == []


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path, out_dir):
    tracked = [{"ticker": "A", "is_bank": False}]
    initial_rows = [
        make_feed_row(row_id, "A", run, close=1.0)
        for row_id, run in enumerate([1, 2, 2, 2])
    ]
    rerun_rows = [
        make_feed_row(9, "A", 2, close=2.0),
        make_feed_row(10, "UNTRACKED", 2, close=2.0),
    ]

    data_dir = write_tables(
        tmp_path / "a", raw_prices=initial_rows, tracked_tickers=tracked
    )
    ingest.land_vendor_feeds(spark, data_dir, out_dir)
    data_dir = write_tables(
        tmp_path / "b", raw_prices=rerun_rows, tracked_tickers=tracked
    )
    manifest = collect_rows(
        ingest.land_vendor_feeds(spark, data_dir, out_dir), "run_at"
    )

    assert values(manifest, "run_at", "record_count") == [
        (nightly_run_time(1), 1),
        (nightly_run_time(2), 1),
    ]
    rerun_partition = Path(
        out_dir, "raw_prices.csv", "nightly_run=20260302T220000.000000Z"
    )
    assert values(read_csv_records(rerun_partition), "close") == ["2.0"]


def test_each_run_writes_four_outputs_and_rerun_removes_stale_data(
    spark, tmp_path, out_dir
):
    tracked = [{"ticker": "A", "is_bank": False}]
    profile = make_feed_row(1, "A", payload="{}")
    initial_dir = write_tables(
        tmp_path / "a",
        raw_prices=[make_feed_row(1, "A", close=1.0)],
        tracked_tickers=tracked,
    )
    rerun_dir = write_tables(
        tmp_path / "b", raw_profiles=[profile, profile], tracked_tickers=tracked
    )

    ingest.land_vendor_feeds(spark, initial_dir, out_dir)
    manifest = collect_rows(ingest.land_vendor_feeds(spark, rerun_dir, out_dir))

    assert values(manifest, "file_name", "record_count") == [("raw_companies.csv", 1)]
    files = list(Path(out_dir).glob("*/nightly_run=20260301T220000.000000Z/part-*.csv"))
    assert len({file.parent for file in files}) == 4 and all(
        "ticker" in file.read_text() for file in files
    )


def test_excess_labels_are_written_to_surplus_file_without_blocking_ingestion(
    spark, data, out_dir, caplog
):
    line_items = [
        ("income", "Total Revenue", 5),
        ("balance", "Goodwill", 6),
        ("cashflow", "Operating Cash Flow", 7),
    ]
    # Simulate a corrupt download with synthetic labels.
    feed = cells("A", *line_items) + cells(
        "Z", *line_items, *(("income", f"Junk {n}", n) for n in range(10_002))
    )
    data_dir = data(
        raw_statement_cells=feed,
        tracked_tickers=[{"ticker": t, "is_bank": False} for t in "AZ"],
    )

    manifest = collect_rows(
        ingest.land_vendor_feeds(spark, data_dir, out_dir), "ticker"
    )

    assert values(manifest, "file_name", "ticker") == [
        ("raw_financials.csv", "A"),
        ("raw_financials.csv", "Z"),
    ]
    records = read_csv_records(f"{out_dir}/raw_financials.csv")
    assert (
        values(records, "total_revenue", "goodwill") == [("5.0", "6.0")] * 2
        and "junk_1" not in records[0]
    )
    surplus = values(
        read_csv_records(f"{out_dir}/{ingest.SURPLUS_FILE}"), "ticker", "name", "amount"
    )
    assert sorted(surplus) == sorted(
        ("Z", f"junk_{n}", f"{n}.0") for n in range(10_002)
    )
    assert "'Z': 10002" in caplog.text


def test_feed_profile_approximates_distinct_counts_and_ignores_duplicates(
    spark, data, tmp_path
):
    days = [
        f"2025-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 26)
    ]
    feed = [
        make_feed_row(n, f"T{n // len(days)}", date=days[n % len(days)], close=1.0)
        for n in range(45_000)
    ]
    feed += [
        make_feed_row(-1, None, date=DAY, close=1.0),
        make_feed_row(-2, "A", 2, date="n/a", close=1.0),
    ]

    profile = collect_by_key(
        quality.feed_profile_approx(spark, data(raw_prices=feed)), "run_at"
    )
    profile_with_duplicates = collect_by_key(
        quality.feed_profile_approx(
            spark, write_tables(tmp_path, raw_prices=feed[::-1] * 2)
        ),
        "run_at",
    )

    first_run = profile[nightly_run_time(1)]
    second_run = profile[nightly_run_time(2)]
    assert values([first_run], "row_count", "usable_count", "ticker_estimate") == [
        (45_001, 45_000, 150)
    ]
    assert (first_run["first_date"], first_run["last_date"]) == (
        date(2025, 1, 1),
        date(2025, 12, 25),
    )
    assert (
        first_run["bar_estimate"]
        == profile_with_duplicates[nightly_run_time(1)]["bar_estimate"]
        == pytest.approx(45_000, rel=0.05)
    )
    assert values(
        [second_run], "row_count", "usable_count", "first_date", "bar_estimate"
    ) == [(1, 0, None, 0)]
