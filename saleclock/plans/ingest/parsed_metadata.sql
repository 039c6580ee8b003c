SELECT file_name, body,
    CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN from_json(body, '{
        "type": "VARCHAR", "achievements": "BOOLEAN", "mature": "BOOLEAN", "earlyAccess": "BOOLEAN",
        "releaseDate": "VARCHAR", "tags": ["VARCHAR"],
        "stats": {"rank": "INTEGER", "collected": "INTEGER"}, "players": {"peak": "BIGINT"},
        "reviews": [{"source": "VARCHAR", "score": "INTEGER", "count": "INTEGER"}]
    }') END AS doc
FROM info_documents
