"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    append_to_table,
    make_feed_row,
    collect_rows,
    values,
)
from tickerloom.operators import cleaning, keys
from tickerloom.operators.keys import first_per_key, filter_feed_by_tickers
from tickerloom.plans import dashboards, quality, reports


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query, uses_python",
    [
        (dashboards.price_signals, False),
        (quality.fill_gaps, False),
    ],
)
def test_per_ticker_queries_shuffle_once_and_use_python_only_for_fitting(
    spark, sample_dir, plan_of, query, uses_python
):
    plan = plan_of(query(spark, sample_dir))

    assert (
        plan_operators(plan).count("Scan")
        == plan_operators(plan).count("Exchange")
        == 1
    )
    assert "SinglePartition" not in plan and "BatchEvalPython" not in plan
    assert sum("Arrow" in name for name in plan_operators(plan)) == uses_python


@pytest.mark.parametrize(
    "lookup",
    [reports.recent_prices, reports.statement_history, reports.moving_average_30],
)
def test_lookup_pushes_down_ticker_filter_as_literal(
    spark, sample_dir, plan_of, lookup
):
    assert "EqualTo(ticker,D'D)" in plan_of(lookup(spark, sample_dir, ticker="D'D"))


@pytest.mark.parametrize(
    "query",
    [
        reports.pe_ratio,
        quality.panel_balance,
    ],
)
def test_global_aggregates_avoid_cross_join(spark, sample_dir, plan_of, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        plan_operators(plan_of(query(spark, sample_dir)))
    )


@pytest.mark.parametrize("query", [dashboards.trailing_12m_returns])
def test_reused_result_does_not_rescan_prices(spark, sample_dir, plan_of, query):
    assert "stock_prices" not in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        reports.recent_prices,
        dashboards.trailing_changes,
        dashboards.metric_leaders,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert "WindowGroupLimit Exchange" in " ".join(
        plan_operators(plan_of(query(spark, sample_dir)))
    )


@pytest.fixture
def skewed_feed(spark):
    """Return a feed in which one ticker accounts for a third of the rows."""
    return spark.range(30_000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 'HOT', string(id % 1000)) AS ticker"
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(skewed_feed, plan_of):
    plan = plan_of(first_per_key(skewed_feed, ["ticker"], "row_id"))

    assert "HashAggregate Exchange HashAggregate" in " ".join(plan_operators(plan))


def test_large_feed_shuffles_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    history = [
        make_feed_row(n, "A", date="2025-12-31", close=1.0 + n) for n in range(400)
    ]
    session.conf.set("spark.tickerloom.bytesPerTask", 100)
    append_to_table(tmp_path, "raw_prices", [*history, history[20]])
    feed_df = session.read.parquet(f"{tmp_path}/raw_prices.parquet")
    candidate_counts = []
    original_distinct = type(feed_df).distinct
    monkeypatch.setattr(
        type(feed_df),
        "distinct",
        lambda df: candidate_counts.append(df.count()) or original_distinct(df),
    )

    deduplicated_rows = collect_rows(
        cleaning.distinct_bars_with_close(feed_df), "row_id"
    )

    assert values(deduplicated_rows, "row_id") == list(
        range(400)
    ) and candidate_counts == [9]


@pytest.mark.parametrize("most_blocks, is_broadcast", [(100, True), (1, False)])
def test_resolves_all_duplicates_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, plan_of, most_blocks, is_broadcast
):
    monkeypatch.setattr(keys, "MOST_BROADCAST_BLOCKS", most_blocks)
    session = spark.newSession()
    session.conf.set("spark.tickerloom.bytesPerTask", 100)
    duplicate_ids = [None, -(2**63), -9, -1, 0, 23, 2**63 - 1]
    for row_ids in ([*range(-60, 60), *duplicate_ids], duplicate_ids):
        append_to_table(
            tmp_path,
            "raw_prices",
            [
                make_feed_row(row_id, ticker)
                for row_id in row_ids
                for ticker in ("A", "B", None)
            ],
        )
    feed_df = session.read.parquet(f"{tmp_path}/raw_prices.parquet")

    deduplicated_df = keys.resolve_duplicates(
        feed_df,
        lambda candidates_df: candidates_df.distinct(),
        col("row_id"),
        ["ticker"],
    )

    assert ("BroadcastHashJoin" in plan_of(deduplicated_df)) == is_broadcast
    assert_same_rows(collect_rows(deduplicated_df), collect_rows(feed_df.distinct()))


def test_shuffle_join_distributes_skewed_ticker_across_partitions(spark, skewed_feed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    feed_df = session.createDataFrame(skewed_feed.toArrow())

    filtered_df = filter_feed_by_tickers(
        feed_df, feed_df.select("ticker").distinct()
    ).selectExpr("*", "spark_partition_id() AS task")

    rows_per_partition = values(
        collect_rows(filtered_df.filter("ticker = 'HOT'").groupBy("task").count()),
        "count",
    )
    assert sum(rows_per_partition) == 10_000 and max(rows_per_partition) < 5_000
