WITH answers AS (
    SELECT * FROM {{latest_answers}} WHERE title IN (SELECT title FROM {{clean_title_listings}})
)
SELECT title,
    if(a.request_id IS NULL, l.game_id, a.game_id) AS game_id,
    CASE
        WHEN l.list_pos IS NULL THEN 'inserted'
        WHEN a.request_id IS NOT NULL AND a.game_id IS DISTINCT FROM l.game_id THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM game_list l FULL JOIN answers a USING (title)
