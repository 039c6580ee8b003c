SELECT game_id, count(*) AS sale_count, min(discount_pct) AS min_pct, max(discount_pct) AS max_pct,
    avg(discount_pct) AS mean_pct
FROM {{distinct_sales}}
GROUP BY game_id
