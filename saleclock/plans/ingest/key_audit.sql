WITH tables AS (
    SELECT unnest(['game_list', 'game_info', 'game_tags', 'game_history']) AS table_name
), all_rows AS (
    SELECT 'game_list' AS table_name, game_id AS row_key, to_json(t) AS whole FROM game_list t
    UNION ALL SELECT 'game_info', game_id, to_json(t) FROM game_info t
    UNION ALL SELECT 'game_tags', game_id || '/' || tag, to_json(t) FROM game_tags t
    UNION ALL
    SELECT 'game_history', game_id || '/' || epoch_us(observed_at), to_json(t) FROM game_history t
), sized AS (
    SELECT *, count(row_key) OVER (PARTITION BY table_name, row_key) AS key_rows FROM all_rows
)
SELECT table_name, count(whole) AS total_rows, count(whole) - count(row_key) AS null_key_rows,
    count(DISTINCT row_key) AS distinct_keys,
    count(DISTINCT row_key) FILTER (key_rows > 1) AS repeated_keys,
    coalesce(max(key_rows), 0) AS max_rows_per_key,
    count(whole) - count(DISTINCT whole) AS repeated_rows
FROM tables LEFT JOIN sized USING (table_name)
GROUP BY table_name
