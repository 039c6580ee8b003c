-- Over `samples(label, value)`, which the enclosing query defines.
WITH centred AS (
    SELECT label, value, avg(value) OVER (PARTITION BY label) AS own, avg(value) OVER () AS overall
    FROM samples
    WHERE label IS NOT NULL AND value IS NOT NULL
), sums AS (
    SELECT count(*) AS games, count(DISTINCT label)::INTEGER AS group_count,
        sum((own - overall) ** 2) AS ss_between, sum((value - own) ** 2) AS ss_within,
        nullif(count(DISTINCT label), 0) - 1 AS df_between,
        nullif(games, 0) - group_count AS df_within
    FROM centred
), ratios AS (
    SELECT *, nullif(df_between, 0) AS df1, nullif(df_within, 0) AS df2,
        ss_between / df1 AS ms_between, ss_within / df2 AS ms_within,
        ms_between / nullif(ms_within, 0) AS statistic
    FROM sums
)
SELECT * EXCLUDE (df1, df2, statistic), statistic AS f_statistic, {{f_tail}} AS p_value,
    ss_between / nullif(ss_between + ss_within, 0) AS eta_squared
FROM ratios
