WITH tags AS (SELECT game_id, list_sort(list(DISTINCT tag)) AS tags FROM game_tags GROUP BY game_id)
SELECT l.title, game_id, release_date, steam_score, early_access, coalesce(tags.tags, []) AS tags
FROM game_list l LEFT JOIN game_info USING (game_id) LEFT JOIN tags USING (game_id)
