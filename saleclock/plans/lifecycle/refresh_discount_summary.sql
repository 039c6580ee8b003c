WITH earlier_runs AS (
    SELECT * FROM game_history WHERE fetched_at < (SELECT max(fetched_at) FROM game_history)
), stale AS (
    WITH game_history AS (SELECT * FROM earlier_runs) SELECT * FROM {{game_discount_summary}}
)
SELECT game_id, s.discount_timing_eligible, s.price_record_count, s.first_discount_at,
    s.median_discount_pct, s.discount_episode_count, s.days_to_first_discount, s.followup_days,
    s.discounted_within_90_days, s.price_record_count - stale.price_record_count AS new_records,
    stale.discount_timing_eligible AS was_eligible
FROM {{game_discount_summary}} s JOIN stale USING (game_id)
