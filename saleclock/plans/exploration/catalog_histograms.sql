WITH samples(measure, value, bin_count, unit) AS (
    SELECT 'steam_score', steam_score, 25, 1 FROM game_info
    UNION ALL SELECT 'collected', collected, 50, 1 FROM game_info
    UNION ALL SELECT 'steam_review_count', steam_review_count, 500, 1 FROM game_info
)
SELECT measure, bin_number, bin_low, bin_high, n AS games FROM {{histogram_bins}}
