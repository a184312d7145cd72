"""DuckDB reference SQL for the machine learning queries that need no fitted model."""

from tickerloom.operators.features import PRICE_FEATURES
from tickerloom.plans.indicators_sql import PANEL, WINDOW_INDICATORS


def _staged_samples(bars_table: str) -> str:
    return f"""samples AS (
    SELECT *, dense_rank() OVER (ORDER BY date) - 1 AS day, count(DISTINCT date) OVER () AS day_count FROM {bars_table}
    WHERE n >= 252 AND high IS NOT NULL AND low IS NOT NULL AND volumes IS NOT NULL AND future_date IS NOT NULL),
staged AS (
    SELECT *, CASE WHEN day <= 70 * day_count // 100 THEN 'train' WHEN day <= 85 * day_count // 100 THEN 'val'
        ELSE 'test' END AS split
    FROM (SELECT 'event' AS stage, target_event AS label, * FROM samples
        UNION ALL SELECT 'direction', target_direction, * FROM samples WHERE target_event = 1))"""


def _standardise(feature: str) -> str:
    def aggregate_train(agg_func: str) -> str:
        return f"{agg_func}(s.{feature}) FILTER (split = 'train') OVER (PARTITION BY stage)"

    stddev = f"if({aggregate_train('min')} = {aggregate_train('max')}, 1, {aggregate_train('stddev_pop')})"
    return f"(s.{feature} - {aggregate_train('avg')}) / {stddev} AS {feature}"


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {WINDOW_INDICATORS}, {_staged_samples("windowed")}
SELECT stage, ticker, date, split, label FROM staged"""

EMBARGOED_SPLIT_SQL = f"""WITH {WINDOW_INDICATORS}, {_staged_samples("windowed")}
SELECT stage, ticker, date, split, label FROM staged
QUALIFY split = 'test' OR future_date <= max(date) OVER (PARTITION BY split)"""

STANDARDIZE_FEATURES_SQL = f"""WITH RECURSIVE {PANEL}, {_staged_samples("panel")}
SELECT stage, ticker, date, split, {", ".join(map(_standardise, PRICE_FEATURES))} FROM staged s"""

CLASSIFIER_METRICS_SQL = f"""WITH {WINDOW_INDICATORS},
predictions AS (
    SELECT *, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS mid_rank
    FROM (SELECT target_event AS label, round(least(volatility_63d, 1), 6) AS p, (p > 0.5)::INT AS guess
        FROM windowed WHERE n > 63 AND future_date IS NOT NULL)),
confusion AS (
    SELECT positive_class, count(*) FILTER (guess = positive_class AND label = guess) AS tp,
        count(*) FILTER (guess = positive_class AND label <> guess) AS fp,
        count(*) FILTER (guess <> positive_class AND label <> guess) AS fn,
        count(*) FILTER (guess <> positive_class AND label = guess) AS tn,
        (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM (VALUES (0), (1)) classes(positive_class) LEFT JOIN predictions ON true GROUP BY positive_class)
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM confusion"""
