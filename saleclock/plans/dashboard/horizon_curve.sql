WITH flags AS (
    SELECT plan_id, unnest([30, 90, 180, 365]) AS horizon_days,
        unnest([
            discounted_within_30_days, discounted_within_90_days, discounted_within_180_days,
            discounted_within_365_days
        ]) AS flag
    FROM plan_requests LEFT JOIN {{plan_matches}} USING (plan_id)
)
SELECT plan_id, horizon_days, count(flag) AS observed_games,
    count(*) FILTER (flag) AS discounted_games,
    coalesce(100 * discounted_games / nullif(observed_games, 0), 0) AS discounted_pct
FROM flags
GROUP BY plan_id, horizon_days
