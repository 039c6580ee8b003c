SELECT DISTINCT game_id, observed_at, deal_price, regular_price, discount_pct
FROM {{history_entries}}
WHERE game_id NOT IN (SELECT game_id FROM {{rejected_history_documents}})
