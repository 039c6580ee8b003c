WITH first_sales AS {{build_first_sale_table}}
SELECT 'deal_over_70' AS rule_name, game_id, observed_at AS event_at, deal_price AS amount
FROM game_history WHERE deal_price > 70
UNION ALL
SELECT 'percent_over_100', game_id, observed_at, discount_pct
FROM game_history WHERE discount_pct > 100
UNION ALL
SELECT 'sale_before_release', game_id, first_sale_at, first_sale_days
FROM first_sales WHERE first_sale_days < 0
UNION ALL
SELECT 'sale_after_first_year', game_id, first_sale_at, first_sale_days
FROM first_sales WHERE first_sale_days > 365
