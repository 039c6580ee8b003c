WITH names(table_name, column_names) AS (
    VALUES
        ('game_info', [
            'popularity_rank', 'collected', 'steam_score', 'steam_review_count', 'peak_player_count'
        ]),
        ('game_history', ['deal_price', 'regular_price', 'discount_pct'])
), numbers(table_name, cells) AS (
    SELECT 'game_info',
        [popularity_rank, collected, steam_score, steam_review_count, peak_player_count]::DOUBLE[]
    FROM game_info
    UNION ALL SELECT 'game_history', [deal_price, regular_price, discount_pct] FROM game_history
), long AS (
    SELECT table_name, unnest(column_names) AS column_name, unnest(cells) AS value
    FROM names LEFT JOIN numbers USING (table_name)
)
SELECT table_name, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM long
GROUP BY table_name, column_name
