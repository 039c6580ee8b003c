SELECT game_id, min(observed_at) AS first_sale_at, release_date, steam_score, review_tier,
    peak_player_count,
    (epoch_us(first_sale_at) - epoch_us(release_date)) / 86400e6 AS first_sale_days
FROM {{distinct_sales}} JOIN {{catalog_games}} USING (game_id)
WHERE release_date IS NOT NULL
GROUP BY game_id, release_date, steam_score, review_tier, peak_player_count
