WITH samples(label, value) AS (
    SELECT [subset, tier], epoch_us(first_sale_at) - epoch_us(release_date)
    FROM {{build_first_sale_table}}, unnest([review_tier, 'All']) t(tier),
        unnest(['all', 'from_release', 'first_year']) s(subset)
    WHERE CASE subset
        WHEN 'all' THEN true
        WHEN 'from_release' THEN first_sale_days >= 0
        ELSE first_sale_days BETWEEN 0 AND 365
    END
)
SELECT label[1] AS subset, label[2] AS review_tier, n, mean / 86400e6 AS mean_days,
    stddev / 86400e6 AS stddev_days, lowest / 86400e6 AS min_days, q1 / 86400e6 AS q1,
    median / 86400e6 AS median, q3 / 86400e6 AS q3, highest / 86400e6 AS max_days,
    whisker_low / 86400e6 AS whisker_low, whisker_high / 86400e6 AS whisker_high,
    outliers_low + outliers_high AS outliers
FROM {{box_figures}}
