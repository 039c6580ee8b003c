WITH valid AS (
    SELECT *, lag(r) OVER (PARTITION BY game_id ORDER BY price_record_number) AS former
    FROM {{classified_records}}
    WHERE record_status <> 'invalid'
)
SELECT game_id, price_record_number, observed_at,
    (epoch_us(observed_at) - epoch_us(reported_release_date)) / 86400e6 AS days_from_release,
    former / 100 AS old_price_usd, r / 100 AS new_price_usd,
    CASE WHEN r = 0 THEN 'made_free' WHEN r < former THEN 'cut' ELSE 'raise' END AS change_kind,
    100 * (r - former) / nullif(former, 0) AS change_pct
FROM valid LEFT JOIN {{game_dimension}} USING (game_id)
WHERE r <> former
