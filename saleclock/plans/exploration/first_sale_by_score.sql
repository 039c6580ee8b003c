SELECT review_tier, steam_score, floor(first_sale_days / 7)::INTEGER AS week, count(*) AS games
FROM {{build_first_sale_table}}
WHERE first_sale_days >= 0
GROUP BY ALL
