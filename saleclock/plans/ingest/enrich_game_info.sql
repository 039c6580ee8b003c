SELECT g.*, doc.earlyAccess AS early_access, doc.players.peak AS peak_player_count
FROM {{build_core_tables}} g
JOIN game_list l ON l.title = g.title
JOIN {{parsed_metadata}} ON file_name = g.game_id || '.json'
QUALIFY list_pos = max(list_pos) OVER (PARTITION BY g.game_id)
