from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import (
    FIRST_DAY,
    bars,
    make_dataframe,
    make_feed_row,
    report,
    collect_rows,
    values,
)
from tickerloom.schemas import TABLES
from tickerloom.sources.text_files import publish_csv, read_csv
from tickerloom.sources.versioned import VersionedTable

COUNT_COLUMNS = ("rows_before", "inserted", "matched", "rejected", "rows_after")
PROFILE = '{"longName": "Fresh", "sector": "Other"}'


@pytest.fixture
def folder(data) -> str:
    """Write inputs with an existing company (OLD), a new one with a profile (NEW) and one without (STRAY)."""
    tickers = ["OLD", "NEW", "STRAY"]
    return data(
        companies=[{"ticker": "OLD", "name": "Old", "sector": "Kept"}],
        stock_prices=bars("OLD", [5]) + bars("ORPHAN", [1]),
        financial_statements=[report("OLD", 2025, revenue=1, net_income=1)],
        tracked_tickers=[
            {"ticker": "NEW", "is_bank": False},
            {"ticker": "ORPHAN", "is_bank": False},
        ],
        raw_profiles=[
            make_feed_row(n, t, payload=PROFILE) for n, t in enumerate(tickers[:2])
        ],
        raw_prices=[
            make_feed_row(n, t, date=str(FIRST_DAY), close=7.00005)
            for n, t in enumerate(tickers)
        ],
        raw_financials=[
            make_feed_row(
                n,
                t,
                date="2025-12-31",
                report_period="FY",
                total_revenue=3.0,
                net_income=2.0,
            )
            for n, t in enumerate(tickers)
        ],
    )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "with blank"), spark.range(0).schema, part="id % 2"
    )
    table.replace(spark.range(2))
    table.append(spark.range(2, 4))

    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")
        )
    assert values(collect_rows(table.read(), "id"), "id") == [0, 1, 2, 3]

    table.append(spark.range(4, 5))
    table.replace_parts(table.read(parts=[0]).selectExpr("id * 10 AS id"))
    assert values(collect_rows(table.read(), "id"), "id") == [0, 1, 3, 20, 40]

    table.replace(table.read().filter("id > 30"))
    assert values(collect_rows(table.read()), "id") == [40]


def test_legacy_table_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/00000000-00000000")

    with pytest.raises(ValueError, match="layout"):
        VersionedTable(spark, str(tmp_path), spark.range(0).schema).read()


def test_csv_round_trips_edge_case_strings(spark, out_dir):
    texts = [
        None,
        "",
        "a\r\nb",
        "a\rb",
        " x ",
        '"',
        '""',
        "\\",
        'x\\"',
        "a,b",
        "#x",
        "\t",
        "null",
        "商会😀",
        "y" * 50_000,
    ]
    companies_df = make_dataframe(
        spark, "companies", [{"ticker": text, "currency": text} for text in texts]
    )

    assert collect_rows(publish_csv(companies_df, out_dir), "ticker") == collect_rows(
        companies_df, "ticker"
    )


def test_read_csv_parses_invalid_dates_as_null(spark, tmp_path):
    header = ",".join(TABLES["stock_prices"].names)
    (tmp_path / "prices.csv").write_text(
        f"{header}\nA,soon,,,,2.5,,7\nB,2026-01-02,,,,3,,\nC,2026-02-30,,,,4,,\n"
    )

    rows = collect_rows(
        read_csv(spark, str(tmp_path), TABLES["stock_prices"]), "ticker"
    )

    assert values(rows, "date", "close") == [
        (None, 2.5),
        (date(2026, 1, 2), 3),
        (None, 4),
    ]
