SELECT sale_month::INTEGER AS sale_month, count(game_id) AS sale_count,
    count(DISTINCT game_id) AS games
FROM range(1, 13) months(sale_month)
LEFT JOIN {{distinct_sales}} ON sale_month = month(observed_at AT TIME ZONE 'UTC')
GROUP BY ALL
