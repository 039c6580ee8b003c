WITH incoming AS (
    SELECT game_id, title, content_type, achievements, mature, release_date, popularity_rank,
        collected, steam_score, steam_review_count, early_access, peak_player_count
    FROM {{enrich_game_info}}
), changed AS (
    SELECT * FROM incoming EXCEPT SELECT * FROM game_info
)
SELECT *, if(game_id IN (SELECT game_id FROM game_info), 'updated', 'inserted') AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM game_info WHERE game_id NOT IN (SELECT game_id FROM changed)
