WITH pairs AS (
    SELECT *, unnest(['steam_review_score', 'steam_review_count', 'peak_player_count']) AS outcome
    FROM (SELECT unnest(['days_to_first_discount', 'first_discount_pct']) AS discount_measure)
), measured AS (
    UNPIVOT (SELECT * FROM {{eligible_games}} WHERE has_observed_discount)
    ON days_to_first_discount, first_discount_pct INTO NAME discount_measure VALUE x
), points AS (
    UNPIVOT measured
    ON steam_review_score, steam_review_count, peak_player_count INTO NAME outcome VALUE y
), ranked AS (
    SELECT discount_measure, outcome, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM points
    WINDOW by_x AS (PARTITION BY discount_measure, outcome ORDER BY x),
        by_y AS (PARTITION BY discount_measure, outcome ORDER BY y)
)
SELECT discount_measure, outcome, count(rank_x) AS games,
    CASE WHEN min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y)
        THEN corr(rank_x, rank_y)
    END AS rho
FROM pairs LEFT JOIN ranked USING (discount_measure, outcome)
GROUP BY discount_measure, outcome
