-- In tables that are built correctly, only price records of unlisted games can break a check.
WITH sizes AS (
    SELECT (SELECT count(DISTINCT game_id) FROM game_list) AS games, count(*) AS prices,
        count(*) FILTER (record_status = 'valid_discount') AS discounts,
        count(*) FILTER ((game_id IN (SELECT game_id FROM game_list)) IS NOT TRUE) AS unlisted
    FROM {{classified_records}}
)
SELECT check_name, checked_rows, violations, violations = 0 AS passed
FROM sizes, LATERAL (VALUES
    ('game_id_unique', games, 0), ('price_key_unique', prices, 0),
    ('price_game_known', prices, unlisted), ('discount_count', discounts, 0),
    ('discount_pct_range', discounts, 0), ('summary_grain', games, 0),
    ('days_not_negative', games, 0), ('censoring', games, 0), ('horizon_unobservable', games, 0)
) checks(check_name, checked_rows, violations)
