SELECT game_id, observed_at, d / 100 AS deal_price_usd, r / 100 AS regular_price_usd, discount_pct,
    record_status
FROM {{classified_records}}
