WITH cells(column_name, value_text) AS (
    SELECT 'content_type', content_type FROM game_info
    UNION ALL SELECT 'achievements', achievements::VARCHAR FROM game_info
    UNION ALL SELECT 'mature', mature::VARCHAR FROM game_info
    UNION ALL SELECT 'early_access', early_access::VARCHAR FROM game_info
    UNION ALL SELECT 'steam_score', steam_score::VARCHAR FROM game_info
    UNION ALL SELECT 'review_tier', review_tier FROM {{catalog_games}}
    UNION ALL SELECT 'tag', tag FROM game_tags
    UNION ALL SELECT 'discount_pct', discount_pct::VARCHAR FROM game_history
)
SELECT column_name, value_text, count(*) AS row_count
FROM cells
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
