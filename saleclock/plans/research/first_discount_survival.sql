WITH days AS (
    SELECT price_band,
        ceil(if(right_censored, followup_days, days_to_first_discount))::INTEGER AS day_number,
        count(*) FILTER (NOT right_censored) AS discounted_games,
        count(*) FILTER (right_censored) AS censored_games
    FROM {{eligible_games}}
    WHERE release_price_usd IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT price_band, day_number,
        sum(discounted_games + censored_games)
            OVER (PARTITION BY price_band ORDER BY day_number DESC)::BIGINT AS at_risk,
        discounted_games, censored_games
    FROM days
)
SELECT *, product(1 - discounted_games / at_risk) OVER (PARTITION BY price_band ORDER BY day_number)
    AS undiscounted_share
FROM risks
