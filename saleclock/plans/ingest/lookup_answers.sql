WITH usable AS (
    SELECT request_id, CAST(json(body) AS MAP(VARCHAR, VARCHAR)) AS answers
    FROM lookup_responses
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT request_id, unnest(map_keys(answers)) AS title, unnest(map_values(answers)) AS game_id
FROM usable
