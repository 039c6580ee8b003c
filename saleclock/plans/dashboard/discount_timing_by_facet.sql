WITH games AS {{eligible_games}}, members AS (
    SELECT game_id, 'tag' AS facet, unnest(tags) AS facet_value FROM games
    UNION ALL SELECT game_id, 'release_year', release_year::VARCHAR FROM games
    UNION ALL SELECT game_id, 'early_access', early_access::VARCHAR FROM games
    UNION ALL
    SELECT game_id, 'review_tier', review_tier
    FROM games JOIN {{review_tiers}} ON steam_review_score BETWEEN lowest_score AND highest_score
)
SELECT facet, facet_value, count(*) AS games, count(*) FILTER (right_censored) AS censored_games,
    median(days_to_first_discount) AS median_days,
    median(first_discount_pct::DOUBLE) AS median_first_pct,
    100 * avg(discounted_within_90_days::INTEGER) AS within_90_pct
FROM members JOIN games USING (game_id)
WHERE facet_value IS NOT NULL
GROUP BY facet, facet_value
