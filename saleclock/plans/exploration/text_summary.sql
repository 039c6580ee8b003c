WITH names(table_name, column_names) AS (
    VALUES ('game_info', ['game_id', 'title', 'content_type']),
        ('game_tags', ['game_id', 'title', 'tag']), ('game_history', ['game_id'])
), texts(table_name, cells) AS (
    SELECT 'game_info', [game_id, title, content_type] FROM game_info
    UNION ALL SELECT 'game_tags', [game_id, title, tag] FROM game_tags
    UNION ALL SELECT 'game_history', [game_id] FROM game_history
), long AS (
    SELECT table_name, unnest(column_names) AS column_name, unnest(cells) AS value
    FROM names LEFT JOIN texts USING (table_name)
), counts AS (
    SELECT table_name, column_name, value, count(value) AS uses FROM long GROUP BY ALL
)
SELECT table_name, column_name, sum(uses)::BIGINT AS n, count(value) AS distinct_values,
    first(value ORDER BY uses DESC, value) AS top_value, nullif(max(uses), 0) AS top_count
FROM counts
GROUP BY table_name, column_name
