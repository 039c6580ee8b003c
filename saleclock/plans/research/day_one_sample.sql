SELECT first_sale_days <= 1 AS day_one_sale, ln(1 + peak_player_count) AS log_peak
FROM {{build_first_sale_table}}
WHERE first_sale_days >= 0 AND peak_player_count >= 0
