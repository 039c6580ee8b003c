WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE)::TIMESTAMP AT TIME ZONE 'UTC'
        END AS release_date)
    FROM {{load_game_metadata}}
)
SELECT title, game_id, content_type, achievements, mature, release_date, popularity_rank, collected,
    steam_score, steam_review_count, release_date IS NOT NULL AS has_release_date, review_tier
FROM game_list
JOIN dated USING (game_id)
JOIN {{review_tiers}} ON steam_score BETWEEN lowest_score AND highest_score
