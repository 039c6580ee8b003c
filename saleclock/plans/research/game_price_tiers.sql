WITH tops AS (
    SELECT game_id, max(r) / 100 AS top_price,
        first(observed_at ORDER BY r DESC, observed_at) FILTER (r IS NOT NULL) AS top_price_at
    FROM {{classified_records}}
    GROUP BY game_id
)
SELECT tops.*, CASE
    WHEN top_price = 0 THEN 'free' WHEN top_price <= 5 THEN 'under 5'
    WHEN top_price <= 10 THEN '$5-10' WHEN top_price <= 20 THEN '$10-20'
    WHEN top_price <= 30 THEN '$20-30' WHEN top_price > 30 THEN '$30+'
END AS price_tier, peak_player_count
FROM tops LEFT JOIN game_info USING (game_id)
