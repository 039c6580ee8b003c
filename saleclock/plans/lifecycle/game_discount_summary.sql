WITH prices AS (
    SELECT game_id, count(*) AS records, count(*) FILTER (record_status = 'invalid') AS invalid,
        arg_min(regular_price_usd, price_record_number) FILTER (
            record_status <> 'invalid' AND regular_price_usd > 0
            AND days_from_release BETWEEN -1 AND 30
        ) AS release_price_usd
    FROM {{price_records}}
    GROUP BY game_id
), discounts AS (
    SELECT game_id, min(observed_at) AS first_discount_at, min(days_from_release) AS first_day,
        arg_min(discount_pct, discount_record_number) AS first_discount_pct,
        median(discount_pct::DOUBLE) AS median_discount_pct, max(discount_pct) AS max_discount_pct,
        count(DISTINCT discount_episode_number) AS episodes
    FROM {{discount_records}}
    WHERE days_from_release >= -1
    GROUP BY game_id
), games AS (
    SELECT game_id, reported_release_date, discount_timing_eligible,
        coalesce(records, 0) AS price_record_count,
        coalesce(invalid, 0) AS invalid_price_record_count, release_price_usd, first_discount_at,
        first_discount_pct, median_discount_pct, max_discount_pct,
        coalesce(episodes, 0) AS discount_episode_count,
        CASE WHEN discount_timing_eligible AND first_day IS NOT NULL THEN greatest(first_day, 0) END
            AS days_to_first_discount,
        ((SELECT epoch_us(max(observed_at)) FROM game_history) - epoch_us(reported_release_date))
            / 86400e6 AS followup_days,
        first_day IS NOT NULL AS has_observed_discount,
        discount_timing_eligible AND first_day IS NULL AS right_censored
    FROM {{game_dimension}}
    JOIN {{game_price_coverage}} USING (game_id)
    LEFT JOIN prices USING (game_id)
    LEFT JOIN discounts USING (game_id)
), flagged AS (
    SELECT *, [
        CASE WHEN discount_timing_eligible AND followup_days >= n
            THEN coalesce(days_to_first_discount <= n, false)
        END
        FOR n IN [30, 90, 180, 365]
    ] AS flags
    FROM games
)
SELECT * EXCLUDE (flags), flags[1] AS discounted_within_30_days,
    flags[2] AS discounted_within_90_days, flags[3] AS discounted_within_180_days,
    flags[4] AS discounted_within_365_days
FROM flagged
