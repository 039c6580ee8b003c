SELECT file_name[:-6] AS game_id, strlen(body) AS byte_count, doc IS NOT NULL AS readable,
    doc.type AS content_type,
    CASE WHEN readable THEN coalesce(len(doc.reviews), 0)::INTEGER END AS review_entries
FROM {{parsed_metadata}}
WHERE body <> ''
