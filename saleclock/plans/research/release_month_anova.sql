WITH samples(label, value) AS (SELECT release_month, peak_player_count FROM {{catalog_games}})
SELECT * FROM {{variance_analysis}}
