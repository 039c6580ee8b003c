WITH tests(test_name) AS (
    VALUES ('mature'), ('achievements'), ('early_access'), ('early_access_since_2013')
), games AS (
    SELECT *, if(release_date > TIMESTAMPTZ '2013-01-01 00:00:00+00', early_access, NULL)
        AS early_access_since_2013
    FROM {{catalog_games}}
), flags AS (
    UNPIVOT games ON mature, achievements, early_access, early_access_since_2013
    INTO NAME test_name VALUE flag
), counts AS (
    SELECT test_name, review_tier, flag, count(*) AS n FROM flags GROUP BY ALL
), cells AS (
    SELECT *, (r - 1) * (c - 1) AS df, row_total * column_total / games AS expected,
        abs(coalesce(n, 0) - expected) AS gap
    FROM (
        SELECT test_name, sum(n)::BIGINT AS games, count(DISTINCT review_tier) AS r,
            count(DISTINCT flag) AS c
        FROM counts GROUP BY ALL
    )
    NATURAL JOIN (SELECT test_name, review_tier, sum(n) AS row_total FROM counts GROUP BY ALL)
    NATURAL JOIN (SELECT test_name, flag, sum(n) AS column_total FROM counts GROUP BY ALL)
    NATURAL LEFT JOIN counts
), results AS (
    SELECT test_name, games, df, least(r, c) AS k,
        sum(if(df = 1, greatest(gap - 0.5, 0), gap) ** 2 / expected) AS statistic
    FROM cells
    GROUP BY ALL
)
SELECT test_name, coalesce(games, 0) AS games, df::INTEGER AS df, statistic AS chi_square,
    if(df = 0, 1, {{chi_square_tail}}) AS p_value,
    sqrt(statistic / nullif(games * (k - 1), 0)) AS cramers_v
FROM tests LEFT JOIN results USING (test_name)
