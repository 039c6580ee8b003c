WITH held AS (
    SELECT *, epoch_us(coalesce(
        lead(observed_at) OVER (PARTITION BY game_id ORDER BY price_record_number),
        (SELECT max(observed_at) FROM game_history)
    )) - epoch_us(observed_at) AS micros
    FROM {{classified_records}}
    WHERE record_status <> 'invalid'
)
SELECT game_id, sum(micros) / 86400e6 AS tracked_days,
    sum(if(record_status = 'valid_discount', micros, 0)) / 86400e6 AS discounted_days,
    discounted_days / nullif(tracked_days, 0) AS discounted_share,
    sum(micros::HUGEINT * d) / nullif(sum(micros), 0) / 100 AS mean_price_usd
FROM held
GROUP BY game_id
