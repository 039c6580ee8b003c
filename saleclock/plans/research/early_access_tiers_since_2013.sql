SELECT dense_rank() OVER (ORDER BY lowest_score)::INTEGER AS tier_number, review_tier,
    flag AS early_access,
    (SELECT count(*) FROM game_info
     WHERE steam_score BETWEEN lowest_score AND highest_score AND game_info.early_access = flag
        AND release_date > TIMESTAMPTZ '2013-01-01 00:00:00Z') AS games
FROM {{review_tiers}}, (VALUES (false), (true)) flags(flag)
