WITH cohort AS (
    SELECT followup_days >= 90 AS observed, observed AND days_to_first_discount <= 90 AS in_time,
        in_time AND first_discount_pct >= 20 AS deep_enough
    FROM {{eligible_games}}
    WHERE steam_review_score BETWEEN 0 AND 100
)
SELECT count(*) AS cohort_games, count(*) FILTER (observed) AS observed_games,
    count(*) FILTER (in_time) AS discounted_games, count(*) FILTER (deep_enough) AS matched_games,
    100 * discounted_games / nullif(observed_games, 0) AS discounted_pct,
    100 * matched_games / nullif(observed_games, 0) AS matched_pct,
    observed_games < 50 AS small_sample
FROM cohort
