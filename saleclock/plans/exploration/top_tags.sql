SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INTEGER AS tag_rank, tag,
    count(*) AS tag_rows
FROM game_tags
GROUP BY tag
QUALIFY tag_rank <= 7
