WITH asked AS (SELECT request_id, unnest(titles) AS title FROM lookup_responses)
SELECT title, count(DISTINCT request_id) AS times_asked
FROM {{clean_title_listings}} LEFT JOIN asked USING (title)
WHERE title NOT IN (SELECT title FROM {{lookup_answers}})
GROUP BY title
