SELECT * FROM game_tags WHERE game_id NOT IN (SELECT game_id FROM {{build_core_tables}})
UNION ALL
SELECT * FROM {{build_tag_bridge}}
