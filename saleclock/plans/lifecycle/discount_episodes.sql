WITH episodes AS (
    SELECT game_id, discount_episode_number, count(*) AS record_count,
        min(observed_at) AS started_at, max(observed_at) AS last_record_at,
        last(if(next_status = 'valid_full_price', next_at, NULL) ORDER BY discount_record_number)
            AS ended_at,
        arg_min(discount_pct, discount_record_number) AS first_pct, max(discount_pct) AS max_pct,
        min(deal_price_usd) AS lowest_price_usd
    FROM {{sequenced_discounts}}
    GROUP BY game_id, discount_episode_number
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 86400e6 AS duration_days,
    (epoch_us(started_at) - epoch_us(lag(started_at) OVER game)) / 86400e6 AS days_since_previous
FROM episodes
WINDOW game AS (PARTITION BY game_id ORDER BY discount_episode_number)
