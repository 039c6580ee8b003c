WITH ids AS (SELECT DISTINCT game_id FROM game_list WHERE game_id IS NOT NULL)
SELECT 'info' AS kind, game_id
FROM ids WHERE game_id || '.json' NOT IN (SELECT file_name FROM info_documents)
UNION ALL
SELECT 'history', game_id
FROM ids WHERE game_id || '.json' NOT IN (SELECT file_name FROM history_documents)
