WITH listed AS (
    SELECT game_id, arg_min(title, list_pos) AS first_title
    FROM game_list WHERE game_id IS NOT NULL GROUP BY game_id
), tagged AS (
    SELECT game_id, list_sort(list(DISTINCT tag)) AS tag_list FROM game_tags GROUP BY game_id
)
SELECT game_id, coalesce(title, first_title) AS title, content_type,
    release_date AS reported_release_date, steam_score AS steam_review_score, steam_review_count,
    early_access, peak_player_count, coalesce(tag_list, []) AS tags,
    coalesce(content_type = 'game', false) AS is_game
FROM listed LEFT JOIN game_info USING (game_id) LEFT JOIN tagged USING (game_id)
