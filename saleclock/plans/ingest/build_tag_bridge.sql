SELECT DISTINCT game_id, title, tag
FROM game_list
JOIN (SELECT game_id, steam_score, unnest(tags) AS tag FROM {{load_game_metadata}}) USING (game_id)
WHERE tag IS NOT NULL AND steam_score IS NOT NULL
