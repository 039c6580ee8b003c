SELECT s.*, title, tags, steam_review_score, steam_review_count, early_access, peak_player_count,
    year(s.reported_release_date AT TIME ZONE 'UTC')::INTEGER AS release_year, price_band
FROM {{game_discount_summary}} s
JOIN {{game_dimension}} USING (game_id)
LEFT JOIN {{price_bands}} ON release_price_usd >= from_price AND release_price_usd < below_price
WHERE discount_timing_eligible
