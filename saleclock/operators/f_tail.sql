-- The upper tail at the enclosing query's `statistic`, `df1` and `df2`.
SELECT sum(weight * exp(
    lgamma((df1 + df2) / 2) - lgamma(df1 / 2) - lgamma(df2 / 2) + df1 / 2 * ln(df1 / df2)
    + (df1 / 2 - 1) * ln(statistic + beyond)
    - (df1 + df2) / 2 * ln(1 + df1 * (statistic + beyond) / df2)
))
FROM {{tail_grid}}
