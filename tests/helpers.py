"""Helpers for building test data and comparing results."""

import csv
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.schemas import FEEDS, STATEMENT_FEEDS, TABLES

FIRST_DAY = date(2019, 3, 4)


def nightly_run_time(run: int) -> datetime:
    """Return the start timestamp of the given nightly run."""
    return datetime(2026, 3, run, 22, tzinfo=UTC)


def weekdays(count: int, skip: int = 0) -> list[date]:
    return np.busday_offset(FIRST_DAY, np.arange(skip, skip + count)).tolist()


def bars(
    ticker: str, closes: Iterable, skip: int = 0, volumes: Iterable | None = None
) -> list[dict]:
    """Build ``stock_prices`` rows for consecutive weekdays, with every price column set to the close."""
    closes = list(closes)
    volumes = [1000] * len(closes) if volumes is None else volumes
    price_columns = ["open", "high", "low", "close", "adj_close"]
    return [
        {
            "ticker": ticker,
            "date": day,
            **dict.fromkeys(price_columns, close),
            "volume": volume,
        }
        for day, close, volume in zip(weekdays(len(closes), skip), closes, volumes)
    ]


def random_walk(seed: int, count: int, volatility: float = 0.015) -> np.ndarray:
    return np.round(
        100
        * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, volatility, count))),
        2,
    )


def generate_trending_market(n_sessions: int = 760) -> dict[str, list[dict]]:
    """Generate tickers with constant positive, negative or zero drift, so past returns predict future returns."""
    rng = np.random.default_rng(0)

    def make_series(ticker: str, drift: float, length: int = n_sessions) -> list[dict]:
        closes = np.round(100 * np.exp(np.cumsum(rng.normal(drift, 0.005, length))), 2)
        return bars(ticker, closes, volumes=rng.integers(500, 2000, length).tolist())

    drifts = {"UP": 0.002, "DOWN": -0.002, "CALM": 0}
    prices = [
        bar
        for name, drift in drifts.items()
        for i in range(3)
        for bar in make_series(f"{name}{i}", drift)
    ]
    draws = [
        {"draw_id": draw_id, "z": z}
        for draw_id, z in enumerate(rng.standard_normal(200))
    ]
    return {
        "stock_prices": prices + make_series("DELISTED", 0, 400),
        "scenario_draws": draws,
    }


def report(ticker: str, year: int, period: str = "FY", **line_items) -> dict:
    return {
        "ticker": ticker,
        "report_date": date(year, 12, 31),
        "period": period,
        **line_items,
    }


def make_feed_row(row_id: int, ticker: str | None, run: int = 1, **columns) -> dict:
    """Build a raw feed row for the given nightly run."""
    return {
        "row_id": row_id,
        "run_at": nightly_run_time(run),
        "ticker": ticker,
        **columns,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Extra columns are doubles, except ``report_period`` (string)."""
    schema = to_arrow_schema((TABLES | FEEDS)[table_name])
    for extra in dict.fromkeys(
        key for row in rows for key in row if key not in schema.names
    ):
        schema = schema.append(
            pa.field(extra, pa.string() if extra == "report_period" else pa.float64())
        )

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else round(Decimal(str(value)), field.type.scale)
                for value in values
            ]
        return pa.array(values, field.type)

    return pa.Table.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def append_to_table(
    data_dir: str | Path, table_name: str, rows: Sequence[dict]
) -> None:
    """Append rows to a table or feed as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Sequence[dict] | None) -> str:
    """Write tables to ``data_dir``, defaulting to empty. Skip tables passed as None and omitted statement feeds."""
    for name in TABLES | FEEDS:
        rows = tables.get(name, None if name in STATEMENT_FEEDS else [])
        if rows is not None:
            append_to_table(data_dir, name, rows)
    return str(data_dir)


def make_dataframe(spark, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def values(rows: Iterable[dict], *columns: str) -> list:
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def read_csv_records(path: str | Path) -> list[dict]:
    """Read all CSV part files under ``path`` with the standard library parser, as a non-Spark consumer would."""
    records = []
    for part in sorted(Path(path).rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLES | FEEDS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict],
    expected: list[dict],
    ordered: bool = False,
    tolerance: float = 1e-9,
):
    """Assert that the rows match, comparing floats within ``tolerance`` and all other values exactly."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    }
    sort_columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in sort_columns]

    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for name, value in actual_row.items():
            if value != expected_row[name]:
                is_close = name in float_columns and None not in (
                    value,
                    expected_row[name],
                )
                is_close = is_close and math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
                assert (
                    is_close
                ), f"{name}: {value!r} != {expected_row[name]!r} in {actual_row}"
