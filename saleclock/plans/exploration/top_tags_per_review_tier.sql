SELECT review_tier,
    row_number() OVER (PARTITION BY review_tier ORDER BY count(*) DESC, tag)::INTEGER AS tag_rank,
    tag, count(*) AS tag_rows
FROM game_tags JOIN {{catalog_games}} USING (game_id)
WHERE review_tier <> 'Terrible'
GROUP BY review_tier, tag
QUALIFY tag_rank <= 6
