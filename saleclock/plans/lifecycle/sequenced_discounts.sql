WITH valid AS (
    SELECT *, lag(record_status) OVER game AS previous_status,
        (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER game)) / 86400e6 AS gap_days,
        lead(record_status) OVER game AS next_status, lead(observed_at) OVER game AS next_at
    FROM {{price_records}}
    WHERE record_status <> 'invalid'
    WINDOW game AS (PARTITION BY game_id ORDER BY price_record_number)
), discounts AS (
    SELECT *, previous_status IS DISTINCT FROM 'valid_discount' OR gap_days > 14 AS is_episode_start
    FROM valid
    WHERE record_status = 'valid_discount'
)
SELECT *, count(*) OVER game AS discount_record_number,
    count(*) FILTER (is_episode_start) OVER game AS discount_episode_number
FROM discounts
WINDOW game AS (PARTITION BY game_id ORDER BY price_record_number)
