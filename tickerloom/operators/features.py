"""Build classifier features and labels, and assign samples to stages and train/validation/test splits."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, struct

from tickerloom.functions.numeric import SESSIONS_PER_YEAR
from tickerloom.operators import indicators
from tickerloom.operators.regimes import REGIME_FEATURES, with_regimes
from tickerloom.operators.series import prepare_price_bars

PRICE_FEATURES = """
    returns_1d returns_5d returns_10d returns_21d ratio_sma10 ratio_sma20 ratio_sma50 ratio_sma200
    sma_10_20_cross sma_20_50_cross sma_50_200_cross rsi macd_hist bb_pct volatility_10d volatility_21d
    volatility_63d vol_ratio volume_ratio high_low_ratio dist_from_high dist_from_low streak
""".split()
FEATURES = [*PRICE_FEATURES, *REGIME_FEATURES]
LABELS = ["future_return", "target_event", "target_direction"]

# The first stage predicts whether a large price move will occur; the second predicts whether it is upward.
EVENT, DIRECTION = STAGES = ("event", "direction")

# The longest lookback window of any feature.
WARM_UP_BARS = SESSIONS_PER_YEAR


def compute_price_features(prices: DataFrame, adjusted_macd: bool = False) -> DataFrame:
    """Compute the 23 price features and the labels for each bar. ``is_complete`` flags bars with no null features."""
    # Defer the final formulas: in a single step, the generated method would be too large for the JIT compiler.
    bars = indicators.with_indicators(
        prepare_price_bars(prices),
        indicators.adjusted_macd() if adjusted_macd else indicators.macd(),
        indicators.returns(*indicators.RETURN_LAGS),
        indicators.volatility(*indicators.VOLATILITY_LENGTHS),
        indicators.volume_ratio(),
        indicators.rsi(),
        indicators.streaks(),
        indicators.forward_labels(),
        indicators.defer_indicators(
            indicators.trend(),
            indicators.bollinger_bands(),
            indicators.range_position(),
        ),
    )
    is_complete = f"bar >= {WARM_UP_BARS} AND high IS NOT NULL AND low IS NOT NULL AND has_volumes"
    return bars.withColumnRenamed("macd_hist_adj", "macd_hist").selectExpr(
        "ticker",
        "date",
        "bar",
        "next_date",
        "price",
        *PRICE_FEATURES,
        "future_date",
        *LABELS,
        f"{is_complete} AS is_complete",
    )


def build_feature_panel(prices: DataFrame) -> DataFrame:
    """Return complete bars with all 28 features. The latest bars have no labels yet but are kept for scoring."""
    panel = with_regimes(compute_price_features(prices), WARM_UP_BARS)
    return panel.filter("is_complete").select(
        "ticker", "date", "price", *FEATURES, "future_date", *LABELS
    )


def labelled_samples(panel: DataFrame) -> DataFrame:
    """Return the rows with a non-null event label."""
    return panel.filter("target_event IS NOT NULL")


def explode_by_stage(samples: DataFrame) -> DataFrame:
    """Explode each sample into one row per applicable ``stage``, with that stage's ``label``."""
    event = f"struct('{EVENT}' AS stage, target_event AS label)"
    direction = f"struct('{DIRECTION}' AS stage, target_direction AS label)"
    return samples.selectExpr(f"inline(array({event}, {direction}))", "*").filter(
        "label >= 0"
    )


def date_at_percentile(percent: int) -> Column:
    """Aggregate n distinct dates to the one at zero-based index floor(percent * n / 100) in sorted order."""
    return expr(
        f"get(sort_array(collect_list(date)), int({percent} * count(*) div 100))"
    )


def compute_split_dates(
    samples: DataFrame, train_percent: int = 70, val_percent: int = 85
) -> DataFrame:
    """Return one row with the inclusive training and validation cutoff dates, shared by all tickers."""
    cutoffs = struct(
        date_at_percentile(train_percent).alias("train"),
        date_at_percentile(val_percent).alias("val"),
    )
    return samples.select("date").distinct().agg(cutoffs.alias("cuts"))


def with_split(
    samples: DataFrame, cutoffs: DataFrame | None = None, embargo: bool = False
) -> DataFrame:
    """Add a date-based ``split`` column: 'train', 'val' or 'test'.

    ``cutoffs`` is the output of ``compute_split_dates`` and is computed from ``samples`` if omitted.
    Labels are forward-looking, so the last samples of a split use prices from the next one. ``embargo``
    drops those samples to prevent leakage.
    """

    def assign_split(date_column: str) -> Column:
        return expr(
            f"if({date_column} <= cuts.train, 'train', if({date_column} <= cuts.val, 'val', 'test'))"
        )

    with_cutoffs = samples.withColumn(
        "cuts", (compute_split_dates(samples) if cutoffs is None else cutoffs).scalar()
    )
    if embargo:
        with_cutoffs = with_cutoffs.filter(
            assign_split("date") == assign_split("future_date")
        )
    return with_cutoffs.withColumn("split", assign_split("date")).drop("cuts")


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize ``columns`` using the mean and population standard deviation of each stage's training rows.

    Columns with zero variance in the training rows are only centred. The statistics have one row per stage.
    """
    summary = Summarizer.metrics("mean", "std", "count").summary(
        array_to_vector(array(*columns))
    )
    train_stats = (
        df.filter("split = 'train'").groupBy("stage").agg(summary.alias("summary"))
    )
    scaling_params = train_stats.select(
        "stage",
        vector_to_array(col("summary.mean")).alias("means"),
        vector_to_array(col("summary.std")).alias("deviations"),
        expr("sqrt(1 - 1 / summary.count) AS to_population"),
    ).selectExpr(
        "stage",
        *(f"means[{i}] AS {name}_centre" for i, name in enumerate(columns)),
        *(
            f"nvl(nullif(deviations[{i}] * to_population, 0), 1) AS {name}_scale"
            for i, name in enumerate(columns)
        ),
    )
    return df.join(broadcast(scaling_params), "stage", "left").selectExpr(
        *(
            f"({c} - {c}_centre) / {c}_scale AS {c}" if c in columns else c
            for c in df.columns
        )
    )
