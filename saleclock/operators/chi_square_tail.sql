-- The upper tail at the enclosing query's `statistic` and `df`.
SELECT sum(weight * exp(
    (df / 2 - 1) * ln((statistic + beyond) / 2) - (statistic + beyond) / 2
    - lgamma(nullif(df, 0) / 2)
)) / 2
FROM {{tail_grid}}
