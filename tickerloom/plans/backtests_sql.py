"""DuckDB SQL equivalents of the walk-forward queries that do not require a fitted model."""

from tickerloom.plans.common_sql import BARS, PERIODS, ticks
from tickerloom.plans.indicators_sql import (
    PANEL,
    SHARED_POINTS,
    TECH_SCORE,
    quant_scores,
    risk_measures,
)

_AS_OF_BARS = """stops AS (
    SELECT rebal_date, ticker, max(date) AS date, max(n) AS n
    FROM periods JOIN bars ON date <= rebal_date GROUP BY rebal_date, ticker HAVING max(n) >= 252)"""

_TECHNICAL = f"""technical AS (
    SELECT rebal_date, ticker, date AS bar_date, {SHARED_POINTS},
        if(4 * s50 > s200, 2, -2)::DOUBLE AS trend_points,
        CASE WHEN rsi > 70 THEN -2 WHEN rsi > 55 THEN 2 WHEN rsi > 50 THEN 1
            WHEN rsi < 30 AND rsi_move > 0 THEN 2 ELSE 0 END::DOUBLE AS rsi_points,
        CASE WHEN bb_pct > 0.8 AND bb_width > bb_width_prev THEN 1 WHEN bb_pct < 0.2 AND rsi < 30 THEN 0.5
            WHEN bb_pct < 0.2 AND bb_width > bb_width_prev THEN -1 ELSE 0 END::DOUBLE AS band_points,
        {TECH_SCORE} AS tech_score
    FROM stops JOIN panel USING (ticker, date))"""

_FIRST_DRAWS = (
    "SELECT z FROM scenario_draws WHERE isfinite(z) ORDER BY draw_id LIMIT 5000"
)

_QUANT = f"""{risk_measures("SELECT DISTINCT ticker, date, n FROM stops")},
{quant_scores("(252 * m - 0.03) / (s * sqrt(252) + 1e-10)", _FIRST_DRAWS, 253)},
quant AS (
    SELECT rebal_date, ticker, date AS bar_date, quant_scores.* EXCLUDE (ticker, date)
    FROM stops JOIN quant_scores USING (ticker, date))"""

_SIGNAL_SCORES = f"""{PERIODS},
scores AS (
    SELECT rebal_date, ticker, score FROM periods JOIN signal_scores ON date <= rebal_date WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY rebal_date, ticker ORDER BY date DESC, row_id DESC) = 1)"""

_HOLDINGS = """holdings AS (
    SELECT *, (5 - len(long_tickers)) / 5 AS cash_weight FROM (
        SELECT rebal_date, exit_date, count(*) AS scored_count,
            coalesce(list(ticker ORDER BY score DESC, ticker) FILTER (score > 0), [])[:5] AS long_tickers
        FROM scores JOIN periods USING (rebal_date) GROUP BY rebal_date, exit_date))"""

_QUOTES = f"quotes AS (SELECT ticker, date, {ticks('adj_close')} AS t FROM stock_prices WHERE adj_close > 0)"

_TRADES = f"""{_HOLDINGS}, {_QUOTES},
gains AS (
    SELECT rebal_date, sum(b.t / a.t - 1) AS total_gain,
        avg(b.t / a.t - 1) FILTER (list_contains(long_tickers, a.ticker)) AS held_gain
    FROM holdings JOIN quotes a ON a.date = rebal_date JOIN quotes b ON b.date = exit_date AND b.ticker = a.ticker
    GROUP BY rebal_date),
trades AS (
    SELECT h.* EXCLUDE (held_before),
        1 - len(list_intersect(long_tickers, coalesce(held_before, []))) / 5 AS turnover,
        turnover * 0.003 AS cost_drag,
        if(len(long_tickers) = 0, 0, held_gain) * (1 - cash_weight) - cost_drag AS strat_ret,
        coalesce(total_gain, 0) / (SELECT count(DISTINCT ticker) FROM stock_prices) AS bm_ret
    FROM (SELECT *, lag(long_tickers) OVER (ORDER BY rebal_date) AS held_before FROM holdings) h
    LEFT JOIN gains USING (rebal_date))"""

_NAVS = """navs AS (
    SELECT *, product(1 + strat_ret) OVER (ORDER BY date) AS strat_nav,
        product(1 + bm_ret) OVER (ORDER BY date) AS bm_nav
    FROM daily_returns),
daily AS (
    SELECT *, strat_nav / max(strat_nav) OVER (ORDER BY date) - 1 AS strat_drawdown,
        bm_nav / max(bm_nav) OVER (ORDER BY date) - 1 AS bm_drawdown
    FROM navs)"""

_DAILY = f"""{_SIGNAL_SCORES}, {_HOLDINGS}, {_QUOTES},
levels AS (
    SELECT rebal_date, calendar.date, cash_weight, sum(t) / count(t) AS bm_level,
        sum(t) FILTER (list_contains(long_tickers, ticker))
            / count(t) FILTER (list_contains(long_tickers, ticker)) AS strat_level
    FROM holdings JOIN calendar ON calendar.date BETWEEN rebal_date AND exit_date LEFT JOIN quotes USING (date)
    GROUP BY rebal_date, calendar.date, cash_weight),
daily_returns AS (
    SELECT date, coalesce(strat_level / lag(strat_level) OVER w - 1, 0) * (1 - cash_weight) AS strat_ret,
        coalesce(bm_level / lag(bm_level) OVER w - 1, 0) AS bm_ret
    FROM levels WINDOW w AS (PARTITION BY rebal_date ORDER BY date) QUALIFY date > rebal_date),
{_NAVS}"""

REBALANCE_PERIODS_SQL = f"WITH {PERIODS} SELECT * FROM periods"

TECHNICAL_SCORE_WF_SQL = f"WITH RECURSIVE {PANEL}, {PERIODS}, {_AS_OF_BARS}, {_TECHNICAL} SELECT * FROM technical"

QUANT_SCORE_WF_SQL = (
    f"WITH {BARS}, {PERIODS}, {_AS_OF_BARS}, {_QUANT} SELECT * FROM quant"
)

RULE_SCORE_BACKTEST_SQL = f"""WITH RECURSIVE {PANEL}, {PERIODS}, {_AS_OF_BARS}, {_TECHNICAL}, {_QUANT},
scores AS (
    SELECT rebal_date, ticker, tech_score + quant_score AS score FROM technical JOIN quant USING (rebal_date, ticker)),
{_TRADES}
SELECT * FROM trades"""

SELECT_HOLDINGS_SQL = f"WITH {_SIGNAL_SCORES}, {_HOLDINGS} SELECT * FROM holdings"

SELECTION_FREQUENCY_SQL = f"""WITH {_SIGNAL_SCORES}, {_HOLDINGS}
SELECT ticker, count(*) AS periods_held, (row_number() OVER (ORDER BY count(*) DESC, ticker))::INT AS rank
FROM (SELECT unnest(long_tickers) AS ticker FROM holdings) GROUP BY ticker"""

PERIOD_RETURNS_SQL = (
    f"WITH {_SIGNAL_SCORES}, {_TRADES} SELECT * EXCLUDE (scored_count) FROM trades"
)

PERIOD_SUMMARY_SQL = f"""WITH {_SIGNAL_SCORES}, {_TRADES}
SELECT count(*) AS period_count, avg(if(strat_ret > 0, 1, 0)) AS strat_win_rate,
    avg(if(bm_ret > 0, 1, 0)) AS bm_win_rate, avg(strat_ret) AS avg_strat_ret, avg(bm_ret) AS avg_bm_ret,
    max(strat_ret) AS best_ret, min(strat_ret) AS worst_ret, avg(strat_ret - bm_ret) AS avg_excess_ret,
    avg(turnover) AS avg_turnover, avg(cost_drag) AS avg_cost_drag
FROM trades"""

ROLLING_SHARPE_SQL = f"""WITH {_SIGNAL_SCORES}, {_TRADES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY rebal_date) AS k, count(*) OVER () AS n,
        greatest(4, count(*) OVER () // 5)::INT AS size
    FROM trades)
SELECT a.rebal_date, a.size AS window_size,
    if(count(b.strat_ret) = a.size, 2 * avg(b.strat_ret) / (stddev_samp(b.strat_ret) + 1e-10), NULL) AS strat_sharpe,
    if(count(b.bm_ret) = a.size, 2 * avg(b.bm_ret) / (stddev_samp(b.bm_ret) + 1e-10), NULL) AS bm_sharpe
FROM numbered a JOIN numbered b ON b.k BETWEEN a.k - a.size + 1 AND a.k
WHERE a.n > a.size GROUP BY a.rebal_date, a.size"""

DAILY_NAV_SQL = f"WITH {_DAILY} SELECT * FROM daily"

DAILY_NAV_NET_SQL = f"""WITH {_SIGNAL_SCORES}, {_TRADES},
positions AS (
    SELECT trades.*, calendar.date, bought.ticker, bought.t AS cost
    FROM trades JOIN calendar ON calendar.date > rebal_date AND calendar.date <= exit_date
    LEFT JOIN quotes bought ON bought.date = rebal_date),
levels AS (
    SELECT rebal_date, p.date, coalesce(avg(t / cost), 1) AS bm_level,
        cash_weight - cost_drag
            + (1 - cash_weight) * coalesce(avg(t / cost) FILTER (list_contains(long_tickers, p.ticker)), 1)
            AS strat_level
    FROM positions p ASOF LEFT JOIN quotes q ON q.ticker = p.ticker AND q.date <= p.date
    GROUP BY rebal_date, p.date, cash_weight, cost_drag),
daily_returns AS (
    SELECT date, strat_level / lag(strat_level, 1, 1) OVER w - 1 AS strat_ret,
        bm_level / lag(bm_level, 1, 1) OVER w - 1 AS bm_ret
    FROM levels WINDOW w AS (PARTITION BY rebal_date ORDER BY date)),
{_NAVS}
SELECT * FROM daily"""

PERFORMANCE_STATS_SQL = f"""WITH {_DAILY},
both_series AS (
    SELECT 'strategy' AS series, strat_ret AS r, strat_drawdown AS drawdown FROM daily
    UNION ALL SELECT 'benchmark', bm_ret, bm_drawdown FROM daily),
figures AS (
    SELECT series, 1000000 * product(1 + r) AS final_equity, pow(product(1 + r), 252 / count(*)) - 1 AS ann_return,
        stddev_samp(r) * sqrt(252) AS ann_volatility, (ann_return - 0.03) / (ann_volatility + 1e-10) AS sharpe,
        if(min(r) >= 0, 0, (ann_return - 0.03) / (stddev_samp(r) FILTER (r < 0) * sqrt(252) + 1e-10)) AS sortino,
        min(drawdown) AS max_drawdown, ann_return / (1e-10 - max_drawdown) AS calmar, avg((r > 0)::INT) AS win_rate
    FROM both_series GROUP BY series HAVING count(*) >= 10)
SELECT *, (SELECT count(*) FROM daily) AS n_obs
FROM (VALUES ('strategy'), ('benchmark')) wanted(series) LEFT JOIN figures USING (series)"""
