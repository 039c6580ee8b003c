SELECT game_id, price_record_number, observed_at, d / 100 AS deal_price_usd,
    r / 100 AS regular_price_usd, discount_pct,
    CASE WHEN r > 0 THEN round_even(10000 * (r - d) / r, 0) / 100 END AS calculated_discount_pct,
    record_status, count(*) OVER (PARTITION BY game_id, observed_at) > 1 AS ambiguous_timestamp,
    (epoch_us(observed_at) - epoch_us(reported_release_date)) / 86400e6 AS days_from_release
FROM {{classified_records}} LEFT JOIN {{game_dimension}} USING (game_id)
