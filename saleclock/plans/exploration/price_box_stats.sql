WITH samples(label, value) AS (
    SELECT 'deal_price', round_even(deal_price * 100, 0) FROM game_history
    UNION ALL SELECT 'regular_price', round_even(regular_price * 100, 0) FROM game_history
    UNION ALL SELECT 'discount_pct', discount_pct FROM game_history
)
SELECT label AS measure, coalesce(n, 0) AS n, q1 / unit AS q1, median / unit AS median,
    q3 / unit AS q3, whisker_low / unit AS whisker_low, whisker_high / unit AS whisker_high,
    coalesce(outliers_low, 0) AS outliers_low, coalesce(outliers_high, 0) AS outliers_high
FROM (VALUES ('deal_price', 100), ('regular_price', 100), ('discount_pct', 1)) units(label, unit)
LEFT JOIN {{box_figures}} USING (label)
