WITH tags AS (
    SELECT tag, count(peak_player_count) AS tag_rows,
        median(peak_player_count::DOUBLE) AS median_peak
    FROM game_tags JOIN game_info USING (game_id)
    GROUP BY tag
)
SELECT row_number() OVER (ORDER BY median_peak DESC, tag)::INTEGER AS tag_rank, *
FROM tags
WHERE tag_rows >= 15
QUALIFY tag_rank <= 20
