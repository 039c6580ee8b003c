WITH tiers AS (
    SELECT price_tier, count(*) AS n, avg(log_peak) AS m, var_samp(log_peak) AS v, v / n AS s
    FROM {{price_tier_sample}}
    GROUP BY price_tier
), pairs AS (
    SELECT a.price_tier AS tier_a, b.price_tier AS tier_b, a.n AS games_a, b.n AS games_b,
        (a.m - b.m) / sqrt(nullif(a.s + b.s, 0)) AS t, t * t AS statistic, 1 AS df1,
        CASE
            WHEN t IS NULL THEN NULL
            WHEN a.n = b.n THEN a.n + b.n - 2
            ELSE (a.s + b.s) ** 2 / (a.s ** 2 / (a.n - 1) + b.s ** 2 / (b.n - 1))
        END AS df2,
        (a.m - b.m) / sqrt(nullif((a.n - 1) * a.v + (b.n - 1) * b.v, 0) / (a.n + b.n - 2))
            * (1 - 3 / (4 * (a.n + b.n) - 9)) AS hedges_g
    FROM tiers a JOIN tiers b ON a.price_tier < b.price_tier
), tested AS (
    SELECT *, {{f_tail}} AS p_value FROM pairs
)
SELECT tier_a, tier_b, games_a, games_b, t AS t_statistic, df2 AS df, p_value,
    if(p_value * count(*) OVER () > 1, 1, p_value * count(*) OVER ()) AS p_corrected, hedges_g
FROM tested
