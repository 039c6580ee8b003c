WITH variables AS (
    SELECT unnest([
        'achievements', 'mature', 'early_access', 'popularity_rank', 'collected', 'steam_score',
        'steam_review_count', 'peak_player_count', 'has_release_date'
    ]) AS name
), numbers AS (
    SELECT game_id, COLUMNS(* EXCLUDE (game_id, title, content_type, release_date))::DOUBLE,
        (release_date IS NOT NULL)::DOUBLE AS has_release_date
    FROM game_info
), cells AS (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (game_id)) INTO NAME name VALUE value
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS correlation
    FROM cells a JOIN cells b USING (game_id)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM variables a, variables b)
LEFT JOIN measured USING (column_a, column_b)
