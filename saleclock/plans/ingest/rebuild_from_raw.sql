-- Each nested WITH puts one stage's output in the place of the stored table of that name.
WITH mapping AS (
    SELECT title, game_id, row_number() OVER (ORDER BY title) AS list_pos FROM {{resolve_title_ids}}
)
SELECT game_id, discount_timing_eligible, price_record_count, invalid_price_record_count,
    release_price_usd, first_discount_pct, discount_episode_count, days_to_first_discount,
    followup_days, right_censored
FROM (
    WITH game_list AS (SELECT * FROM mapping)
    SELECT * FROM (
        WITH game_info AS {{enrich_game_info}}, game_history AS {{load_price_history}}
        SELECT * FROM {{game_discount_summary}}
    )
)
