SELECT * FROM {{lookup_answers}}
QUALIFY request_id = max(request_id) OVER (PARTITION BY title)
