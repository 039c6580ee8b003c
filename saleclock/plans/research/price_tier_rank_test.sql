WITH ranked AS (
    SELECT price_tier, count(*) OVER ()::DOUBLE AS total,
        count(*) OVER (PARTITION BY peak_player_count) AS ties,
        rank() OVER (ORDER BY peak_player_count) + (ties - 1) / 2 AS place
    FROM {{price_tier_sample}}
), tiers AS (
    SELECT price_tier, total, count(*) AS games, avg(place) AS mean_rank,
        sum(ties * ties - 1) AS tied
    FROM ranked
    GROUP BY price_tier, total
), test AS (
    SELECT *, (count(*) OVER () - 1)::INTEGER AS df,
        CASE WHEN df > 0 THEN
            12 / (total * (total + 1)) * sum(games * (mean_rank - (total + 1) / 2) ** 2) OVER ()
            / nullif(1 - sum(tied) OVER () / (total ** 3 - total), 0)
        END AS statistic
    FROM tiers
)
SELECT price_tier, games, mean_rank, statistic AS h_statistic, df, {{chi_square_tail}} AS p_value
FROM test
