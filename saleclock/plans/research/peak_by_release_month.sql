SELECT release_month, count(peak_player_count) AS games, avg(peak_player_count) AS mean_peak,
    median(peak_player_count::DOUBLE) AS median_peak
FROM {{catalog_games}}
WHERE release_month IS NOT NULL
GROUP BY release_month
