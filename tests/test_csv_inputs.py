import os
from datetime import date
from decimal import Decimal

from tests.helpers import assert_same_rows, make_feed_row, collect_rows, values
from tickerloom.plans import ingest, reports
from tickerloom.sources.tables import Tables

# Sample downloads in the format saved by a vendor's client library. The company is fictional.
VENDOR_FILES = {
    "raw_companies.csv": 'ticker,name,sector,description\nA,"Acme, Inc.",Tools,"Two\nlines"\nA,Later,Other,\n',
    "raw_prices.csv": (
        "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Capital Gains,Ticker\r\n"
        "2026-01-05 00:00:00-05:00,9,11,8,10.00005,1200.0,0,0,0,A\r\n"
        "soon,9,11,8,10,1200,0,0,0,A\r\n"
    ),
    "raw_financials.csv": "Date,Total Revenue,Basic EPS,Misc. Items,Report_Period,Ticker\n2025-12-31,2.5e9,4,x,FY,A\n",
}


def test_cleaning_and_reports_work_with_csv_only_inputs(spark, tmp_path, out_dir):
    for name, text in VENDOR_FILES.items():
        (tmp_path / name).write_bytes(text.encode())

    for clean in (ingest.clean_companies, ingest.clean_prices, ingest.clean_statements):
        clean(spark, str(tmp_path), out_dir)

    assert values(
        collect_rows(reports.top_revenue(spark, out_dir)), "name", "revenue"
    ) == [("Acme, Inc.", "2,500,000,000")]
    assert values(collect_rows(reports.pe_ratio(spark, out_dir)), "pe_ratio") == [2.5]
    recent_prices = collect_rows(reports.recent_prices(spark, out_dir, ticker="A"))
    assert values(recent_prices, "date", "adj_close", "volume") == [
        (date(2026, 1, 5), Decimal("10.0001"), 1200)
    ]


def test_landed_feeds_round_trip(spark, data, out_dir):
    bars = [
        make_feed_row(7, "A", run=1, date="2026-01-05", close=0.1 + 0.2),
        make_feed_row(3, "A", run=2, date="", close=1e300, volume=2**62),
    ]
    data_dir = data(
        raw_prices=bars, tracked_tickers=[{"ticker": "A", "is_bank": False}]
    )

    ingest.land_vendor_feeds(spark, data_dir, out_dir)

    assert_same_rows(
        *(
            collect_rows(Tables(spark, path).feed("raw_prices"))
            for path in (out_dir, data_dir)
        ),
        tolerance=0
    )
    assert Tables(spark, out_dir).feed("raw_financials").isEmpty()


def write_files(directory, files: dict[str, str]) -> None:
    """Write the files in order, with modification times increasing by one minute."""
    directory.mkdir()
    for minute, (name, text) in enumerate(files.items()):
        (directory / name).write_text(text)
        os.utime(directory / name, (1.7e9 + 60 * minute,) * 2)


def test_each_feed_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": "Ticker,Date,Total Revenue,Net Income\nA,2025-12-31,100,10\n",
        "b [2] 50%.csv": "Ticker,Date,Net Income,Total Revenue\nB,2025-12-31,20,200\n",
        "c.csv": 'Ticker,"Two\nLines",Date,Total Revenue\nC,1,2025-12-31,300\n',
        "d.csv": 'Ticker,"Two\nLines",Date,Net Income\nD,1,2025-12-31,40\n',
        "empty.csv": "",
    }
    write_files(tmp_path / "raw_financials.csv", files)

    statements = collect_rows(ingest.clean_statements(spark, str(tmp_path)), "ticker")

    assert values(statements, "revenue", "net_income") == [
        (100, 10),
        (200, 20),
        (300, None),
        (None, 40),
    ]
