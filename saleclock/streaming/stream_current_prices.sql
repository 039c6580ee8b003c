SELECT game_id, observed_at, d / 100 AS deal_price_usd, r / 100 AS regular_price_usd, discount_pct,
    record_status = 'valid_discount' AS on_sale, min(d) OVER game / 100 AS lowest_price_usd
FROM {{classified_records}}
WHERE record_status <> 'invalid'
WINDOW game AS (PARTITION BY game_id)
QUALIFY price_record_number = max(price_record_number) OVER game
