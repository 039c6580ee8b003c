WITH buckets AS (
    SELECT plan_id, unnest([1, 2, 3, 4, 5]) AS bucket_number,
        unnest(['0–30', '31–90', '91–180', '181–365', '366+']) AS timing
    FROM plan_requests
), timed AS (
    SELECT *,
        1 + len([n FOR n IN [30, 90, 180, 365] IF days_to_first_discount > n]) AS bucket_number
    FROM {{plan_matches}}
    WHERE days_to_first_discount IS NOT NULL
)
SELECT buckets.*, count(game_id) AS games,
    median(first_discount_pct::DOUBLE) AS median_first_discount_pct
FROM buckets LEFT JOIN timed USING (plan_id, bucket_number)
GROUP BY ALL
