SELECT game_id, false AS unreadable, count(*) AS entries,
    count(*) FILTER (shop IS DISTINCT FROM 61) AS wrong_shop,
    count(*) FILTER (currency IS DISTINCT FROM 'USD') AS wrong_currency,
    count(*) FILTER (observed_at IS NULL) AS bad_time
FROM {{history_entries}}
GROUP BY game_id
HAVING wrong_shop + wrong_currency + bad_time > 0
UNION ALL
SELECT game_id, true, NULL, NULL, NULL, NULL FROM {{parsed_histories}} WHERE doc IS NULL
