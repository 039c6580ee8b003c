SELECT 'release_month' AS test_name, games, f_statistic AS statistic, df_between::DOUBLE AS df1,
    df_within::DOUBLE AS df2, p_value, eta_squared AS effect_size
FROM {{release_month_anova}}
UNION ALL
SELECT test_name, games, chi_square, df, NULL, p_value, cramers_v
FROM {{review_tier_independence}} WHERE test_name <> 'mature'
UNION ALL
SELECT 'day_one_sale', day_one_games + other_games, t_statistic, df, NULL, p_value, peak_ratio
FROM {{day_one_sale_test}}
UNION ALL
SELECT 'price_tier', games, f_statistic, df_between, df_within, p_value, eta_squared
FROM {{price_tier_anova}}
