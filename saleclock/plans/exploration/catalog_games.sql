SELECT game_info.*, review_tier, year(release_date AT TIME ZONE 'UTC')::INTEGER AS release_year,
    month(release_date AT TIME ZONE 'UTC')::INTEGER AS release_month
FROM game_info JOIN {{review_tiers}} ON steam_score BETWEEN lowest_score AND highest_score
