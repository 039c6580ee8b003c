WITH games AS (SELECT COLUMNS(*)::VARCHAR FROM {{catalog_games}}),
pairs(row_variable, column_variable, row_value, column_value) AS (
    SELECT 'mature', 'review_tier', mature, review_tier FROM games
    UNION ALL SELECT 'review_tier', 'achievements', review_tier, achievements FROM games
    UNION ALL SELECT 'review_tier', 'early_access', review_tier, early_access FROM games
    UNION ALL SELECT 'achievements', 'mature', achievements, mature FROM games
    UNION ALL SELECT 'release_month', 'review_tier', release_month, review_tier FROM games
), counts AS (
    SELECT *, count(*) AS n FROM pairs WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT row_variable, column_variable, row_value, column_value, coalesce(n, 0) AS games,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY row_variable, column_variable, row_value)
        AS row_share
FROM (SELECT DISTINCT row_variable, column_variable, row_value FROM counts)
NATURAL JOIN (SELECT DISTINCT row_variable, column_variable, column_value FROM counts)
NATURAL LEFT JOIN counts
