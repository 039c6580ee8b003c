SELECT title, if(request_id IS NULL, l.game_id, a.game_id) AS game_id, request_id
FROM game_list l FULL JOIN {{latest_answers}} a USING (title)
