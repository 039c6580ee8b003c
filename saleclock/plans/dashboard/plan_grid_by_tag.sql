WITH settings AS (
    SELECT tag, target_days, target_depth::INTEGER AS target_depth,
        followup_days >= target_days AS observed,
        observed AND days_to_first_discount <= target_days AS in_time,
        in_time AND first_discount_pct >= target_depth AS deep_enough
    FROM {{eligible_games}}, unnest(tags) t(tag), unnest([30, 90, 180, 365]) d(target_days),
        range(5, 80, 5) p(target_depth)
    WHERE steam_review_score BETWEEN 0 AND 100
)
SELECT tag, target_days, target_depth, count(*) FILTER (observed) AS observed_games,
    count(*) FILTER (in_time) AS discounted_games, count(*) FILTER (deep_enough) AS matched_games,
    100 * matched_games / nullif(observed_games, 0) AS matched_pct,
    observed_games < 50 AS small_sample
FROM settings
GROUP BY tag, target_days, target_depth
