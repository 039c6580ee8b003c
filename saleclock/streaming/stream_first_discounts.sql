SELECT game_id, observed_at AS first_discount_at, discount_pct AS first_discount_pct,
    greatest(epoch_us(observed_at) - epoch_us(release_date), 0) / 86400e6 AS days_after_release
FROM {{classified_records}} JOIN game_info USING (game_id)
WHERE record_status = 'valid_discount'
    AND epoch_us(observed_at) - epoch_us(release_date) >= -86400e6
QUALIFY price_record_number = min(price_record_number) OVER (PARTITION BY game_id)
