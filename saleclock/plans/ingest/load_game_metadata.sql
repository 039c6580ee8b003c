WITH readable AS (
    SELECT game_id, doc, [r FOR r IN doc.reviews IF r.source = 'Steam'][1] AS review
    FROM (SELECT DISTINCT game_id FROM game_list)
    JOIN {{parsed_metadata}} ON file_name = game_id || '.json'
    WHERE doc IS NOT NULL
)
SELECT game_id, doc.type AS content_type, doc.achievements AS achievements, doc.mature AS mature,
    doc.releaseDate AS release_date, doc.stats.rank AS popularity_rank,
    doc.stats.collected AS collected, review.score AS steam_score,
    review.count AS steam_review_count, coalesce(doc.tags, []) AS tags
FROM readable
