WITH moments AS (
    SELECT count(*) FILTER (day_one_sale) AS n1, count(*) FILTER (NOT day_one_sale) AS n2,
        avg(log_peak) FILTER (day_one_sale) AS m1, avg(log_peak) FILTER (NOT day_one_sale) AS m2,
        var_samp(log_peak) FILTER (day_one_sale) / n1 AS s1,
        var_samp(log_peak) FILTER (NOT day_one_sale) / n2 AS s2
    FROM {{day_one_sample}}
), test AS (
    SELECT *, (m1 - m2) / sqrt(nullif(s1 + s2, 0)) AS t, t * t AS statistic, 1 AS df1,
        nullif(s1 + s2, 0) ** 2 / (s1 ** 2 / (n1 - 1) + s2 ** 2 / (n2 - 1)) AS df2
    FROM moments
)
SELECT n1 AS day_one_games, n2 AS other_games, m1 AS day_one_mean, m2 AS other_mean,
    t AS t_statistic, df2 AS df, {{f_tail}} AS p_value, exp(m1 - m2) AS peak_ratio,
    100 * (exp(m1 - m2) - 1) AS peak_change_pct
FROM test
