WITH RECURSIVE links AS (
    SELECT DISTINCT title, game_id
    FROM (SELECT title, game_id FROM game_list UNION SELECT title, game_id FROM {{lookup_answers}})
    WHERE game_id IS NOT NULL
), reach(game_id, other) AS (
    SELECT game_id, game_id FROM links
    UNION
    SELECT r.game_id, b.game_id
    FROM reach r JOIN links a ON a.game_id = r.other JOIN links b ON b.title = a.title
), members AS (
    SELECT game_id, min(other) AS group_id FROM reach GROUP BY game_id
), sizes AS (
    SELECT group_id, count(DISTINCT game_id) AS group_ids, count(DISTINCT title) AS group_titles
    FROM members JOIN links USING (game_id)
    GROUP BY group_id
)
SELECT game_id, group_id, group_ids, group_titles FROM members JOIN sizes USING (group_id)
