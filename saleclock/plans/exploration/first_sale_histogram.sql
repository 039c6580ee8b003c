WITH samples(measure, value, bin_count, unit) AS (
    SELECT 'wait', epoch_us(first_sale_at) - epoch_us(release_date), 100, 86400e6
    FROM {{build_first_sale_table}}
    WHERE first_sale_days >= 0
)
SELECT bin_number, bin_low, bin_high, n AS games FROM {{histogram_bins}}
