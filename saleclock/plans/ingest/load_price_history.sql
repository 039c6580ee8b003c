SELECT * FROM {{accepted_prices}} WHERE game_id IN (SELECT game_id FROM game_list)
