SELECT DISTINCT game_id, observed_at, discount_pct
FROM game_history
WHERE discount_pct BETWEEN 1 AND 100
