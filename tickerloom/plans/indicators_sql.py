"""DuckDB reference SQL for the indicator and risk queries, using sliding windows, recursive CTEs and brute force."""

from tickerloom.plans.common_sql import BARS, OVER_TICKER, trailing_window

_SUMS = ", ".join(
    f"if(n >= {k}, sum(t) {trailing_window(k)}, NULL) AS s{k}, s{k} / {k * 10000} AS sma_{k}"
    for k in (10, 20, 50, 200)
)
_RETURNS = ", ".join(
    f"c / lag(c, {k}) {OVER_TICKER} - 1 AS returns_{k}d" for k in (1, 5, 10, 21)
)
_VOLATILITIES = ", ".join(
    f"if(n > {k}, stddev_samp(r) {trailing_window(k)} * sqrt(252), NULL) AS volatility_{k}d"
    for k in (10, 21, 63)
)

WINDOW_INDICATORS = f"""{BARS},
framed AS (
    SELECT *, {_SUMS}, {_RETURNS}, {_VOLATILITIES},
        sum(greatest(step, 0)) {trailing_window(14)} AS gains, sum(greatest(-step, 0)) {trailing_window(14)} AS losses,
        sum(t * t) {trailing_window(20)} AS squares,
        if(count(volume) {trailing_window(20)} = 20, sum(volume) {trailing_window(20)}, NULL) AS volumes,
        if(n >= 252, max(adj_close) {trailing_window(252)}, NULL) AS high_52w,
        if(n >= 252, min(adj_close) {trailing_window(252)}, NULL) AS low_52w,
        sign(step)::INT AS direction,
        n - row_number() OVER (PARTITION BY ticker, sign(step) ORDER BY date) AS run,
        lead(date, 63) {OVER_TICKER} AS future_date, lead(t, 63) {OVER_TICKER} - t AS future_step
    FROM bars),
derived AS (
    SELECT *, volatility_10d / (volatility_63d + 1e-10) AS vol_ratio,
        {", ".join(f"c / (sma_{k} + 1e-10) - 1 AS ratio_sma{k}" for k in (10, 20, 50, 200))},
        if(2 * s10 > s20, 1, 0) AS sma_10_20_cross, if(5 * s20 > 2 * s50, 1, 0) AS sma_20_50_cross,
        if(4 * s50 > s200, 1, 0) AS sma_50_200_cross,
        if(n >= 7, gains / least(n, 14) / 10000, NULL) AS avg_gain,
        if(n >= 7, losses / least(n, 14) / 10000, NULL) AS avg_loss,
        100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)) AS rsi_early, if(n >= 14, rsi_early, NULL) AS rsi,
        sqrt((20 * squares - s20 * s20) / 380) / 10000 AS deviation,
        ((20 * t - s20) / 200000 + 2 * deviation) / (4 * deviation + 1e-10) AS bb_pct,
        4 * deviation / (sma_20 + 1e-10) AS bb_width,
        volume / (volumes / 20 + 1e-10) AS volume_ratio,
        c / high_52w::DOUBLE - 1 AS dist_from_high, c / low_52w::DOUBLE - 1 AS dist_from_low,
        (adj_close - low)::DOUBLE / ((high - low)::DOUBLE + 1e-10) AS high_low_ratio,
        future_step / t AS future_return, (20 * abs(future_step) > t)::INT AS target_event,
        CASE target_event WHEN 0 THEN -1 WHEN 1 THEN (future_step > 0)::INT END AS target_direction
    FROM framed),
windowed AS (
    SELECT *, lag(rsi) {OVER_TICKER} AS rsi_prev, lag(bb_width, 5) {OVER_TICKER} AS bb_width_prev,
        gains * (1000000 * lag(losses) {OVER_TICKER} + 14) - lag(gains) {OVER_TICKER} * (1000000 * losses + 14) AS rsi_move,
        (direction * row_number() OVER (PARTITION BY ticker, direction, run ORDER BY date))::INT AS streak
    FROM derived)"""

# Subtract each ticker's first price before smoothing so that a constant series stays at exactly 0.
EMA_INDICATORS = """smoothing AS (
    SELECT ticker, date, n, c AS origin, 0::DOUBLE AS fast, 0::DOUBLE AS slow, 0::DOUBLE AS signal,
        0::DOUBLE AS fast_adj, 0::DOUBLE AS slow_adj, 0::DOUBLE AS signal_adj
    FROM bars WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.date, b.n, origin,
        fast + 2 / 13 * (c - origin - fast) AS next_fast, slow + 2 / 27 * (c - origin - slow) AS next_slow,
        signal + 2 / 10 * (next_fast - next_slow - signal),
        fast_adj + 2 / 13 / (1 - pow(11 / 13, b.n)) * (c - origin - fast_adj) AS next_fast_adj,
        slow_adj + 2 / 27 / (1 - pow(25 / 27, b.n)) * (c - origin - slow_adj) AS next_slow_adj,
        signal_adj + 2 / 10 / (1 - pow(8 / 10, b.n)) * (next_fast_adj - next_slow_adj - signal_adj)
    FROM smoothing s JOIN bars b ON b.ticker = s.ticker AND b.n = s.n + 1),
smoothed AS (
    SELECT ticker, date, origin + fast AS ema_12, origin + slow AS ema_26, fast - slow AS macd_line,
        signal AS macd_signal, fast - slow - signal AS macd_hist,
        lag(fast - slow - signal) OVER (PARTITION BY ticker ORDER BY date) AS macd_hist_prev,
        origin + fast_adj AS ema_12_adj, origin + slow_adj AS ema_26_adj,
        fast_adj - slow_adj - signal_adj AS macd_hist_adj
    FROM smoothing)"""

PANEL = f"{WINDOW_INDICATORS}, {EMA_INDICATORS}, panel AS (SELECT * FROM windowed JOIN smoothed USING (ticker, date))"

SHARED_POINTS = """
    CASE WHEN 20 * t > s20 AND 50 * t > s50 THEN 2 WHEN 20 * t < s20 AND 50 * t < s50 THEN -2
        WHEN 20 * t > s20 AND 50 * t < s50 THEN 0.5 WHEN 20 * t < s20 AND 50 * t > s50 THEN -0.5
        ELSE 0 END::DOUBLE AS price_points,
    if(100 * volume::HUGEINT > 6 * volumes, 1.5 * direction, 0)::DOUBLE AS volume_points,
    CASE WHEN macd_hist > 0 AND macd_hist > macd_hist_prev THEN 1
        WHEN macd_hist < 0 AND macd_hist < macd_hist_prev THEN -1 ELSE 0 END::DOUBLE AS macd_points"""

TECH_SCORE = "(price_points + trend_points + rsi_points + volume_points + band_points + macd_points) / 2"


def risk_measures(as_of_query: str) -> str:
    """Build risk measure CTEs by joining each ``as_of_query`` row (ticker, date, n) to its trailing 252 bars."""
    return f"""years AS (
    SELECT s.ticker, s.date, s.n, b.n AS position, b.c, b.r,
        b.c / max(b.c) OVER (PARTITION BY s.ticker, s.n ORDER BY b.n) - 1 AS drawdown
    FROM ({as_of_query}) s JOIN bars b ON b.ticker = s.ticker AND b.n BETWEEN s.n - 251 AND s.n),
measures AS (
    SELECT ticker, date, n, avg(r) AS m, stddev_samp(r) AS s, if(n >= 252, min(drawdown), NULL) AS max_drawdown,
        max(c) FILTER (position = n) / max(c) FILTER (position = n - 62) - 1 AS momentum
    FROM years GROUP BY ticker, date, n)"""


def quant_scores(sharpe_expr: str, draws_query: str, min_bars: int) -> str:
    """Build CTEs that score ``risk_measures``, applying every Monte Carlo draw to each row with enough bars."""
    return f"""scenarios AS (
    SELECT ticker, date, avg((gain > 0)::INT) AS pop, quantile_cont(gain, 0.05) AS var_95
    FROM (
        SELECT *, exp(63 * (m - s * s / 2) + s * sqrt(63) * unnest((SELECT list(z) FROM ({draws_query})))) - 1 AS gain
        FROM measures WHERE n >= {min_bars})
    GROUP BY ticker, date),
quant_scores AS (
    SELECT ticker, date, if(n >= 253, {sharpe_expr}, NULL) AS sharpe, max_drawdown, momentum, pop, var_95,
        (CASE WHEN sharpe > 1 THEN 1 WHEN sharpe < 0 THEN -1 ELSE 0 END
        + CASE WHEN max_drawdown > -0.15 THEN 1 WHEN max_drawdown < -0.25 THEN -1 ELSE 0 END
        + CASE WHEN momentum > 0.05 THEN 1 WHEN momentum < -0.05 THEN -1 ELSE 0 END
        + CASE WHEN pop > 0.6 THEN 1 WHEN pop < 0.4 THEN -1 ELSE 0 END
        + CASE WHEN var_95 > -0.15 THEN 1 WHEN var_95 < -0.25 THEN -1 ELSE 0 END)::DOUBLE AS quant_score
    FROM (SELECT * REPLACE (round(max_drawdown, 13) AS max_drawdown, round(momentum, 13) AS momentum) FROM measures)
    LEFT JOIN scenarios USING (ticker, date))"""


_SHARPE = "if(s = 0, 0, (252 * m - 0.03) / (s * sqrt(252)))"
_LATEST_BARS = "SELECT ticker, max(date) AS date, max(n) AS n FROM bars GROUP BY ticker"
_MONTH_ENDS = f"{_LATEST_BARS}, date_trunc('month', date)"

RETURNS_AND_VOLATILITY_SQL = f"""WITH {WINDOW_INDICATORS}
SELECT ticker, date, COLUMNS('^(returns|volatility)_'), vol_ratio FROM windowed"""

TREND_FEATURES_SQL = (
    f"WITH {WINDOW_INDICATORS} SELECT ticker, date, COLUMNS('sma') FROM windowed"
)

RSI_SQL = f"WITH {WINDOW_INDICATORS} SELECT ticker, date, avg_gain, avg_loss, rsi_early, rsi, rsi_prev FROM windowed"

BOLLINGER_BANDS_SQL = f"""WITH {WINDOW_INDICATORS}
SELECT ticker, date, sma_20 AS bb_middle, sma_20 + 2 * stddev_samp(c) {trailing_window(20)} AS bb_upper,
    sma_20 - 2 * stddev_samp(c) {trailing_window(20)} AS bb_lower, sma_20 + 2 * stddev_pop(c) {trailing_window(20)} AS pop_upper,
    sma_20 - 2 * stddev_pop(c) {trailing_window(20)} AS pop_lower, bb_pct, bb_width, bb_width_prev
FROM windowed"""

EMA_MACD_SQL = f"WITH RECURSIVE {BARS}, {EMA_INDICATORS} SELECT * FROM smoothed"

RANGE_POSITION_SQL = f"""WITH {WINDOW_INDICATORS}
SELECT ticker, date, high_52w, low_52w, dist_from_high, dist_from_low, high_low_ratio FROM windowed"""

PRICE_STREAKS_SQL = (
    f"WITH {WINDOW_INDICATORS} SELECT ticker, date, direction, streak FROM windowed"
)

FORWARD_LABELS_SQL = f"""WITH {WINDOW_INDICATORS}
SELECT ticker, date, future_date, future_return, target_event, target_direction
FROM windowed WHERE future_date IS NOT NULL"""

INDICATOR_PANEL_SQL = f"""WITH RECURSIVE {PANEL}
SELECT ticker, date, adj_close, sma_20, sma_50, sma_200, volume_ratio, rsi, rsi_prev, bb_pct, bb_width,
    bb_width_prev, macd_hist, macd_hist_prev
FROM panel"""

_TECHNICAL = f"""{PANEL},
technical AS (
    SELECT *, {SHARED_POINTS}, coalesce(2 * sign(4 * s50 - s200), 0)::DOUBLE AS trend_points,
        CASE WHEN rsi_prev IS NULL THEN 0 WHEN rsi > 55 AND rsi <= 70 THEN 2 WHEN rsi > 50 AND rsi <= 55 THEN 1
            WHEN rsi < 30 AND rsi_move > 0 THEN 2 WHEN rsi > 70 AND rsi_move < 0 THEN -2
            WHEN rsi > 30 AND rsi < 50 THEN -1 ELSE 0 END::DOUBLE AS rsi_points,
        CASE WHEN bb_width_prev IS NULL THEN 0 WHEN bb_pct > 0.8 AND bb_width > bb_width_prev THEN 1
            WHEN bb_pct < 0.2 AND bb_width > bb_width_prev THEN -1
            WHEN bb_pct < 0.2 AND rsi < 30 AND rsi_move > 0 THEN 0.5 ELSE 0 END::DOUBLE AS band_points,
        {TECH_SCORE} AS tech_score
    FROM panel)"""

TECHNICAL_SCORE_SQL = f"""WITH RECURSIVE {_TECHNICAL}
SELECT ticker, date, COLUMNS('_points$'), tech_score FROM technical"""

TECHNICAL_LEADERBOARD_SQL = f"""WITH RECURSIVE {_TECHNICAL}
SELECT ticker, date, (row_number() OVER (ORDER BY tech_score DESC, ticker))::INT AS rank, tech_score, rsi,
    bb_pct, volume_ratio, format('${{:,}}.{{:02d}}', cents // 100, cents % 100) AS price_text,
    coalesce(format('${{:,}}.{{:02d}}', mean_cents // 100, mean_cents % 100), 'N/A') AS sma_200_text,
    format('{{:+.2f}}', tech_score) AS score_text
FROM (SELECT *, ((t + 50) // 100)::BIGINT AS cents, ((s200 + 10000) // 20000)::BIGINT AS mean_cents FROM technical)
WHERE date = (SELECT max(date) FROM bars)"""

RISK_MEASURES_SQL = f"""WITH {BARS}, {risk_measures(_MONTH_ENDS)}
SELECT ticker, date, n AS bar_count, if(n >= 253, {_SHARPE}, NULL) AS sharpe, max_drawdown, momentum
FROM measures"""

QUANT_SCORE_SQL = f"""WITH {BARS}, {risk_measures(_LATEST_BARS)},
{quant_scores(_SHARPE, "SELECT z FROM scenario_draws WHERE isfinite(z)", 252)}
SELECT * FROM quant_scores"""
