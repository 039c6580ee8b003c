WITH valid AS (
    SELECT *, (observed_at AT TIME ZONE 'UTC')::DATE AS from_day,
        lead(from_day) OVER (PARTITION BY game_id ORDER BY price_record_number) AS next_day,
        max(from_day) OVER () AS last_day
    FROM {{classified_records}}
    WHERE record_status <> 'invalid'
), states AS (
    SELECT record_status = 'valid_discount' AS on_sale, discount_pct,
        from_day + unnest(range(coalesce(next_day, last_day + 1) - from_day))::INTEGER AS price_date
    FROM valid
)
SELECT price_date, count(*) AS tracked_games, count(*) FILTER (on_sale) AS games_on_sale,
    avg(discount_pct) FILTER (on_sale) AS mean_pct
FROM states
GROUP BY price_date
