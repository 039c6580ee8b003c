-- Each nested WITH puts one step's output in the place of the stored table of that name.
WITH mapping AS (
    SELECT title, game_id, row_number() OVER (ORDER BY title) AS list_pos FROM {{resolve_title_ids}}
)
SELECT * FROM (
    WITH game_list AS (SELECT * FROM mapping),
    new_info AS {{upsert_game_info}},
    new_tags AS {{upsert_game_tags}},
    new_history AS (
        SELECT * EXCLUDE (fetched_at) FROM game_history SEMI JOIN game_list USING (game_id)
        UNION ALL SELECT * FROM {{load_price_history}}
    )
    SELECT * FROM (
        WITH game_info AS (FROM new_info), game_tags AS (FROM new_tags),
            game_history AS (FROM new_history)
        SELECT game_id, review_tier,
            if(review_tier IS NULL, NULL, d.reported_release_date IS NOT NULL) AS has_release_date,
            steam_review_score, tags, discount_timing_eligible, price_record_count,
            release_price_usd, first_discount_pct, discount_episode_count, days_to_first_discount,
            followup_days
        FROM {{game_dimension}} d
        JOIN {{game_discount_summary}} USING (game_id)
        LEFT JOIN {{review_tiers}} ON steam_review_score BETWEEN lowest_score AND highest_score
    )
)
