-- The distinct records of the log, with the deal price d and the regular price r in cents.
WITH records AS (
    SELECT DISTINCT game_id, observed_at, round_even(deal_price * 100, 0)::BIGINT AS d,
        round_even(regular_price * 100, 0)::BIGINT AS r, discount_pct
    FROM game_history
)
SELECT *,
    row_number() OVER (
        PARTITION BY game_id
        ORDER BY observed_at, d NULLS LAST, r NULLS LAST, discount_pct NULLS LAST
    ) AS price_record_number,
    CASE
        WHEN (d >= 0 AND r >= 0 AND d <= r + 1) IS NOT TRUE THEN 'invalid'
        WHEN r > 0 AND discount_pct BETWEEN 1 AND 100 AND abs(100 * (r - d) - discount_pct * r) <= r
            THEN 'valid_discount'
        WHEN discount_pct = 0 AND abs(d - r) <= 1 THEN 'valid_full_price'
        ELSE 'invalid'
    END AS record_status
FROM records
