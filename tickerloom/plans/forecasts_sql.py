"""DuckDB reference SQL for the Ljung-Box test, the only time-series test that needs no fitted model."""

from tickerloom.plans.common_sql import BARS

RETURN_AUTOCORRELATION_SQL = f"""WITH {BARS},
centred AS (SELECT ticker, n, r, r - avg(r) OVER (PARTITION BY ticker) AS x FROM bars WHERE n > 1),
totals AS (
    SELECT ticker, count(*) AS n, if(min(r) < max(r), sum(x * x), NULL) AS squares FROM centred GROUP BY ticker),
products AS (
    SELECT a.ticker, a.k, sum(a.x * b.x) AS total
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM centred) a
    JOIN centred b ON b.ticker = a.ticker AND b.n = a.n - a.k GROUP BY ALL),
tests AS (
    SELECT ticker, n, max(total / squares) FILTER (k = 1) AS rho_1,
        n * (n + 2) * sum(pow(total / squares, 2) / (n - k)) AS q_stat
    FROM totals JOIN products USING (ticker) WHERE n > 10 GROUP BY ticker, n)
SELECT *, exp(-q_stat / 2) * (1 + q_stat / 2 + pow(q_stat, 2) / 8 + pow(q_stat, 3) / 48 + pow(q_stat, 4) / 384)
    AS p_value
FROM tests"""
