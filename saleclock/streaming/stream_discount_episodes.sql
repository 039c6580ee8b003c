SELECT game_id, discount_episode_number, started_at, last_record_at, ended_at, record_count, max_pct
FROM {{discount_episodes}}
