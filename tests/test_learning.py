import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    collect_rows,
    generate_trending_market,
    values,
    write_tables,
)
from tickerloom.operators import features
from tickerloom.operators.features import STAGES


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("trending"), **generate_trending_market()
    )


def pairwise_auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions["probability"][predictions["label"] == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_embargo_drops_samples_whose_label_overlaps_next_split(spark):
    samples_df = (
        spark.range(100)
        .selectExpr("date_from_unix_date(id) AS date")
        .selectExpr("*", "date + 5 AS future_date")
    )

    def get_split_sizes(embargo: bool) -> list[int]:
        return values(
            collect_rows(
                features.with_split(samples_df, embargo=embargo)
                .groupBy("split")
                .count(),
                "split",
            ),
            "count",
        )

    assert (get_split_sizes(False), get_split_sizes(True)) == (
        [14, 71, 15],
        [14, 66, 10],
    )
