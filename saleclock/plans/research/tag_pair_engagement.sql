WITH taggings AS (
    SELECT game_id, tag, count(*) OVER (PARTITION BY tag) AS tag_games
    FROM (SELECT DISTINCT game_id, tag FROM game_tags)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games,
    games * (SELECT count(DISTINCT game_id) FROM game_tags) / (a.tag_games * b.tag_games) AS lift,
    median(peak_player_count::DOUBLE) AS median_peak
FROM taggings a JOIN taggings b USING (game_id) LEFT JOIN game_info USING (game_id)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_games, b.tag_games
HAVING games >= 15
