WITH samples(label, value) AS (
    SELECT ['release_month', release_month::VARCHAR], peak_player_count::DOUBLE
    FROM {{catalog_games}} WHERE release_month IS NOT NULL
    UNION ALL SELECT ['day_one_sale', day_one_sale::VARCHAR], log_peak FROM {{day_one_sample}}
    UNION ALL SELECT ['price_tier', price_tier], log_peak FROM {{price_tier_sample}}
)
SELECT label[1] AS comparison, label[2] AS group_label, n, q1, median, q3, whisker_low,
    whisker_high, outliers_low + outliers_high AS outliers
FROM {{box_figures}}
