SELECT bin_number, sale_bin, count(game_id) AS games,
    count(*) FILTER (peak_player_count <= 200000) AS capped_games,
    avg(peak_player_count) FILTER (peak_player_count <= 200000) AS mean_peak,
    median(peak_player_count::DOUBLE) FILTER (peak_player_count <= 200000) AS median_peak
FROM (VALUES
    (1, '0-7', 0, 7), (2, '8-30', 7, 30), (3, '31-90', 30, 90), (4, '91-150', 90, 150),
    (5, '150+', 150, 365)
) bins(bin_number, sale_bin, after_day, last_day)
LEFT JOIN {{build_first_sale_table}} ON first_sale_days > after_day AND first_sale_days <= last_day
GROUP BY bin_number, sale_bin
