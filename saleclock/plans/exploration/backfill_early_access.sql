SELECT game_id,
    EXISTS (
        SELECT 1 FROM {{distinct_sales}} s
        WHERE s.game_id = g.game_id AND s.observed_at < g.release_date
    ) AS sold_before_release,
    g.early_access AS early_access_before,
    if(game_id IN (SELECT game_id FROM {{build_first_sale_table}} WHERE first_sale_days < 0),
        true, g.early_access) AS early_access
FROM game_info g
