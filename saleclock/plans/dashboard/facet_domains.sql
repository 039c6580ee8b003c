WITH games AS {{eligible_games}}
SELECT 'tag' AS facet, tag AS facet_value, count(*) AS games
FROM (SELECT unnest(tags) AS tag FROM games) GROUP BY tag
UNION ALL
SELECT 'year_min', release_year::VARCHAR, count(*)
FROM games WHERE release_year = (SELECT min(release_year) FROM games) GROUP BY release_year
UNION ALL
SELECT 'year_max', release_year::VARCHAR, count(*)
FROM games WHERE release_year = (SELECT max(release_year) FROM games) GROUP BY release_year
UNION ALL
SELECT 'price_band', price_band, count(game_id)
FROM {{price_bands}} LEFT JOIN games USING (price_band) GROUP BY price_band
