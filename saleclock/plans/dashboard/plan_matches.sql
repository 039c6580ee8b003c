SELECT p.plan_id, g.*
FROM plan_requests p
JOIN {{eligible_games}} g ON g.steam_review_score BETWEEN p.score_from AND p.score_to
WHERE (p.year_from IS NULL OR g.release_year >= p.year_from)
    AND (p.year_to IS NULL OR g.release_year <= p.year_to)
    AND (len(p.tags) = 0 OR list_has_any(p.tags, g.tags))
    AND (p.price_band = 'Any' OR p.price_band = g.price_band)
    AND CASE p.early_access
        WHEN 'All' THEN true WHEN 'Yes' THEN g.early_access WHEN 'No' THEN NOT g.early_access
    END
