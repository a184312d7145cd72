"""DuckDB SQL equivalent of the research query that does not require a fitted model."""

CONVICTION_EXTREMES_SQL = """WITH newest AS (
    SELECT ticker, date, score FROM signal_scores WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, row_id DESC) = 1),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, ticker) AS place, count(*) OVER () AS places
    FROM newest WHERE score <> 0 OR (SELECT count(*) FROM newest WHERE score <> 0) < 3)
SELECT 'top' AS side, place::INT AS rank, ticker, date, score FROM ranked WHERE place <= 3
UNION ALL
SELECT 'bottom', (places - place + 1)::INT, ticker, date, score FROM ranked WHERE place > places - 3"""
