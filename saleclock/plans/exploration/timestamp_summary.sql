WITH names(table_name, column_name) AS (
    VALUES ('game_info', 'release_date'), ('game_history', 'observed_at'),
        ('game_history', 'fetched_at')
), times(table_name, column_name, instant) AS (
    SELECT 'game_info', 'release_date', release_date FROM game_info
    UNION ALL SELECT 'game_history', 'observed_at', observed_at FROM game_history
    UNION ALL SELECT 'game_history', 'fetched_at', fetched_at FROM game_history
), figures AS (
    SELECT table_name, column_name, count(instant) AS n, [
        make_timestamptz(floor(micros)::BIGINT)
        FOR micros IN quantile_cont(epoch_us(instant)::DECIMAL(38, 2), [0, 0.25, 0.5, 0.75, 1])
    ] AS places
    FROM names LEFT JOIN times USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, n, places[1] AS earliest, places[2] AS q1, places[3] AS median,
    places[4] AS q3, places[5] AS latest
FROM figures
