WITH ids AS (
    SELECT 'game_list' AS table_name, game_id FROM game_list
    UNION ALL SELECT 'game_info', game_id FROM game_info
    UNION ALL SELECT 'game_tags', game_id FROM game_tags
    UNION ALL SELECT 'game_history', game_id FROM game_history
    UNION ALL SELECT 'history_documents', file_name[:-6] FROM history_documents
), dependencies(child_table, parent_table) AS (
    VALUES ('game_history', 'game_list'), ('game_history', 'game_info'), ('game_tags', 'game_info'),
        ('game_list', 'game_info'), ('history_documents', 'game_list')
)
SELECT child_table, parent_table, c.game_id, count(*) AS child_rows
FROM dependencies JOIN ids c ON c.table_name = child_table
WHERE c.game_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.table_name = parent_table AND p.game_id = c.game_id)
GROUP BY ALL
