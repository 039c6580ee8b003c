SELECT review_tier, steam_score, floor(first_sale_days)::INTEGER AS day, count(*) AS games
FROM {{build_first_sale_table}}
WHERE first_sale_days BETWEEN 0 AND 365
GROUP BY ALL
