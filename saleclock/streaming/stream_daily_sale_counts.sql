SELECT (observed_at AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS sale_count,
    avg(discount_pct) AS mean_pct, max(discount_pct) AS max_pct
FROM {{distinct_sales}}
GROUP BY sale_date
