WITH samples(measure, value, bin_count, unit) AS (
    SELECT 'top_price', round(top_price * 100)::BIGINT,
        greatest(floor(max(top_price) OVER () / 5), 1)::BIGINT, 100
    FROM {{game_price_tiers}}
    WHERE top_price > 0
)
SELECT bin_number::BIGINT AS bin_number, bin_count, bin_low, bin_high, n AS games
FROM {{histogram_bins}}
WHERE n > 0
