from decimal import Decimal
from pathlib import Path

from tests.helpers import (
    bars,
    read_csv_records,
    make_dataframe,
    collect_by_key,
    report,
    collect_rows,
    values,
)
from tickerloom.cli import discover_jobs, main
from tickerloom.operators.reports import price_volatility
from tickerloom.plans import reports


def companies(*tickers: str) -> list[dict]:
    return [{"ticker": ticker, "name": f"{ticker}, Inc."} for ticker in tickers]


def test_latest_year_selection_is_report_specific(spark, data):
    previous = report(
        "A",
        2024,
        revenue="2500.50",
        net_income="-1234567.50",
        total_equity=10**7,
        basic_eps=2,
    )
    latest = report("A", 2025, revenue=0)
    data_dir = data(
        companies=companies("A"),
        financial_statements=[previous, latest],
        stock_prices=bars("A", [10]),
    )

    assert values(
        collect_rows(reports.top_revenue(spark, data_dir)), "revenue", "net_income"
    ) == [("2,501", "-1,234,568")]
    assert values(collect_rows(reports.top_roe(spark, data_dir)), "roe_percent") == [
        Decimal("-12.35")
    ]
    assert values(
        collect_rows(reports.pe_ratio(spark, data_dir)), "ticker", "pe_ratio"
    ) == [("A", None)]


def test_high_leverage_uses_latest_non_null_ratio(spark, data):
    debts = {("A", 2024): 9, ("A", 2025): 2, ("B", 2024): 3, ("B", 2025): None}
    statements = [
        report(*key, total_liabilities=debt, total_equity=1)
        for key, debt in debts.items()
    ]

    leveraged_df = reports.high_leverage(
        spark, data(companies=companies("A", "B"), financial_statements=statements)
    )

    assert values(collect_rows(leveraged_df), "ticker", "debt_to_equity") == [("B", 3)]


def test_price_mean_and_stddev_round_half_up(spark, data):
    prices = (
        bars("HALF", ["1.00", "1.01"] * 3) + bars("ONE", [3]) + bars("NONE", [None])
    )

    volatility_rows = collect_rows(
        reports.price_volatility(spark, data(stock_prices=prices))
    )

    assert values(volatility_rows, "avg_price") == [Decimal("1.01"), 3, None]
    assert values(volatility_rows, "price_volatility") == [Decimal("0.01"), 0, None]


def test_price_volatility_supports_sample_stddev(spark):
    volatility_df = price_volatility(
        make_dataframe(spark, "stock_prices", bars("A", [1, 3, 5]) + bars("B", [1])),
        sample=True,
    )

    assert values(collect_rows(volatility_df), "price_volatility") == [2, None]


def test_exported_files_match_views_and_preserve_row_order(spark, awkward_dir, out_dir):
    reports.export_reports(spark, awkward_dir, out_dir)
    manifest = collect_rows(
        reports.export_reports(spark, awkward_dir, out_dir), "file_name"
    )

    for entry in manifest:
        key = reports.STANDARD_REPORTS[entry["report"]].key
        expected = [
            text or ""
            for text in values(collect_rows(spark.table(entry["report"])), key)
        ]
        assert (
            values(read_csv_records(Path(out_dir, entry["file_name"])), key) == expected
        )
        assert entry["row_count"] == len(expected)


def test_export_continues_after_report_failure(spark, data, out_dir, tmp_path, caplog):
    data_dir = data(
        companies=companies("A"),
        financial_statements=[report("A", 2025, revenue=1)],
        stock_prices=None,
    )

    exit_code = main(
        [
            "export_reports",
            data_dir,
            "--out-dir",
            out_dir,
            "--save",
            str(tmp_path / "listing"),
        ]
    )

    manifest = collect_by_key(spark.read.parquet(str(tmp_path / "listing")), "report")
    assert [manifest[name]["row_count"] for name in reports.STANDARD_REPORTS] == [
        1,
        1,
        0,
        0,
        1,
        None,
        None,
        None,
    ]
    assert "Could not export pe_ratio" in caplog.text
    assert exit_code == 1


def test_cli_prints_result(spark, data, capsys):
    assert main(["panel_balance", data(stock_prices=bars("SHOWN", [1, 2]))]) == 0
    assert "SHOWN" in capsys.readouterr().out
    assert {
        "sync_and_export",
        "stream_price_facts",
        "walk_forward_backtest",
    } < discover_jobs().keys()
