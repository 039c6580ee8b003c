SELECT file_name[:-6] AS game_id,
    CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'ARRAY' THEN from_json(body, '[{
        "timestamp": "VARCHAR", "shop": {"id": "INTEGER"},
        "deal": {
            "price": {"amount": "DOUBLE", "currency": "VARCHAR"},
            "regular": {"amount": "DOUBLE"}, "cut": "INTEGER"
        }
    }]') END AS doc
FROM history_documents
