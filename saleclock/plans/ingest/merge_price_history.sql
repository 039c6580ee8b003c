WITH deliveries AS (
    SELECT true AS is_stored, * EXCLUDE (fetched_at) FROM game_history
    UNION ALL
    SELECT false, * FROM {{load_price_history}}
), records AS (
    SELECT game_id, observed_at, bool_or(is_stored) AS held, bool_or(NOT is_stored) AS offered
    FROM deliveries
    GROUP BY game_id, observed_at, round_even(deal_price * 100, 0),
        round_even(regular_price * 100, 0), discount_pct
)
SELECT game_id, count(*) FILTER (held) AS stored_records,
    count(*) FILTER (offered) AS incoming_records, count(*) FILTER (NOT held) AS inserted_records,
    count(*) AS total_records, max(observed_at) AS last_observed_at
FROM records
GROUP BY game_id
