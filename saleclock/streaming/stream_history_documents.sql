WITH documents AS (SELECT file_name[:-6] AS game_id FROM history_documents)
SELECT game_id, game_id NOT IN (SELECT game_id FROM {{rejected_history_documents}}) AS accepted,
    count(observed_at) AS loaded_records, min(observed_at) AS first_observed_at,
    max(observed_at) AS last_observed_at
FROM documents LEFT JOIN {{accepted_prices}} USING (game_id)
GROUP BY game_id
