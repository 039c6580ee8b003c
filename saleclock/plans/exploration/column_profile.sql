WITH types AS (
    SELECT 'game_info' AS table_name, column_name, column_type FROM (DESCRIBE game_info)
    UNION ALL SELECT 'game_tags', column_name, column_type FROM (DESCRIBE game_tags)
    UNION ALL SELECT 'game_history', column_name, column_type FROM (DESCRIBE game_history)
), counts AS (
    SELECT 'game_info' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM game_info
    UNION ALL BY NAME
    SELECT 'game_tags' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM game_tags
    UNION ALL BY NAME
    SELECT 'game_history' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM game_history
), filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME column_name VALUE non_null_rows
)
SELECT table_name, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(column_type, ' ', 1))
    END AS data_type,
    total_rows, non_null_rows
FROM types JOIN filled USING (table_name, column_name)
