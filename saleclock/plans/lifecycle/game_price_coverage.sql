WITH seen AS (
    SELECT game_id, min(observed_at) AS first_at, min(days_from_release) AS start_days,
        bool_or(ambiguous_timestamp) AS ambiguous
    FROM {{price_records}}
    GROUP BY game_id
)
SELECT game_id, first_at AS first_price_observed_at, start_days AS price_coverage_start_days,
    first_at IS NOT NULL AS has_price_history,
    coalesce(ambiguous, false) AS has_ambiguous_price_history,
    coalesce(
        is_game AND reported_release_date <= (SELECT max(observed_at) FROM game_history)
            AND start_days BETWEEN -1 AND 7 AND NOT ambiguous,
        false
    ) AS discount_timing_eligible
FROM {{game_dimension}} LEFT JOIN seen USING (game_id)
