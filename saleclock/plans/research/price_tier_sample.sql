SELECT price_tier, peak_player_count, ln(1 + peak_player_count) AS log_peak
FROM {{game_price_tiers}}
WHERE price_tier IS NOT NULL AND peak_player_count >= 0
