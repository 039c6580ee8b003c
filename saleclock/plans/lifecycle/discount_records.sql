SELECT game_id, discount_record_number, discount_episode_number, is_episode_start, previous_status,
    gap_days, observed_at, deal_price_usd, regular_price_usd, discount_pct, days_from_release
FROM {{sequenced_discounts}}
