WITH cohorts AS (
    SELECT plan_id, game_id, followup_days >= target_days AS observed,
        observed AND days_to_first_discount <= target_days AS in_time,
        in_time AND first_discount_pct >= target_depth AS deep_enough
    FROM plan_requests LEFT JOIN {{plan_matches}} USING (plan_id)
)
SELECT plan_id, count(game_id) AS cohort_games, count(*) FILTER (observed) AS observed_games,
    count(*) FILTER (in_time) AS discounted_games, count(*) FILTER (deep_enough) AS matched_games,
    100 * discounted_games / nullif(observed_games, 0) AS discounted_pct,
    100 * matched_games / nullif(observed_games, 0) AS matched_pct,
    observed_games < 50 AS small_sample
FROM cohorts
GROUP BY plan_id
