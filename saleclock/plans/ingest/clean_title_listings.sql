WITH lines AS (
    SELECT file_name,
        unnest(regexp_split_to_array(raw_text, '[\n\v\f\r\x1c-\x1e\x{85}\x{2028}\x{2029}]')) AS line
    FROM listing_pastes
)
SELECT file_name, regexp_replace(line, '^[\t\p{Zs}]+|[\t\p{Zs}]+$', '', 'g') AS title
FROM lines
WHERE title NOT IN ('', '-', 'Release', 'Rating', 'Price')
    AND NOT regexp_full_match(title, '\$?\p{Nd}+(\.\p{Nd}+)?|\p{Nd}+(\.\p{Nd}+)?%')
