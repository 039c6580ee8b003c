SELECT (greatest(epoch_us(started_at) - epoch_us(release_date), 0) // (365 * 86400000000))::INTEGER
        AS age_years,
    count(*) AS episodes, count(DISTINCT game_id) AS games, avg(max_pct) AS mean_pct,
    median(max_pct::DOUBLE) AS median_pct, avg((max_pct >= 50)::INTEGER) AS half_off_share
FROM {{discount_episodes}}
JOIN {{game_price_coverage}} USING (game_id)
JOIN game_info USING (game_id)
WHERE discount_timing_eligible
GROUP BY age_years
