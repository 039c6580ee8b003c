WITH samples(measure, value, bin_count, unit) AS (
    SELECT 'sale', discount_pct, 25, 1 FROM {{distinct_sales}}
    UNION ALL SELECT 'game_min', min_pct, 25, 1 FROM {{discount_range_per_game}}
    UNION ALL SELECT 'game_max', max_pct, 25, 1 FROM {{discount_range_per_game}}
)
SELECT measure, bin_number, bin_low, bin_high, n FROM {{histogram_bins}}
