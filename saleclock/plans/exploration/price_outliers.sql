WITH samples(label, value, unit) AS (
    SELECT 'deal_price', round_even(deal_price * 100, 0), 100 FROM game_history
    UNION ALL SELECT 'regular_price', round_even(regular_price * 100, 0), 100 FROM game_history
    UNION ALL SELECT 'discount_pct', discount_pct, 1 FROM game_history
)
SELECT label AS measure, value / unit AS amount, if(value < whisker_low, 'low', 'high') AS side,
    count(*) AS row_count
FROM samples JOIN {{box_figures}} USING (label)
WHERE value NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
