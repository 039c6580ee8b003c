WITH runs AS (
    SELECT fetched_at, count(*) AS delivered_rows,
        max(max(observed_at)) OVER (ORDER BY fetched_at) AS cutoff
    FROM game_history GROUP BY fetched_at
), records AS (
    SELECT c.game_id, c.observed_at, record_status, min(fetched_at) AS first_run
    FROM {{classified_records}} c JOIN game_history h
        ON c.game_id = h.game_id AND c.observed_at = h.observed_at
        AND c.d IS NOT DISTINCT FROM round_even(deal_price * 100, 0)::BIGINT
        AND c.r IS NOT DISTINCT FROM round_even(regular_price * 100, 0)::BIGINT
        AND c.discount_pct IS NOT DISTINCT FROM h.discount_pct
    GROUP BY c.game_id, c.observed_at, price_record_number, record_status
), held AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(reported_release_date)) / 86400e6 AS days,
        max(observed_at) FILTER (first_run < fetched_at) OVER (PARTITION BY fetched_at, game_id)
            AS latest_before
    FROM runs JOIN records ON first_run <= fetched_at LEFT JOIN {{game_dimension}} USING (game_id)
), games AS (
    SELECT fetched_at, delivered_rows, cutoff, is_game IS NOT NULL AS listed, count(*) AS n,
        count(*) FILTER (first_run = fetched_at) AS arrived,
        count(*) FILTER (first_run = fetched_at AND observed_at < latest_before) AS late,
        count(*) FILTER (record_status = 'valid_discount') AS discounts,
        count(*) FILTER (record_status = 'invalid') AS invalid,
        count(*) FILTER (record_status = 'valid_discount' AND days >= -1) > 0 AS discounted,
        is_game AND reported_release_date <= cutoff AND min(days) BETWEEN -1 AND 7
            AND count(DISTINCT observed_at) = count(*) AS eligible
    FROM held GROUP BY fetched_at, delivered_rows, cutoff, game_id, is_game, reported_release_date
)
SELECT fetched_at, delivered_rows, sum(arrived)::BIGINT AS new_records,
    sum(late)::BIGINT AS late_records, sum(n)::BIGINT AS distinct_price_records,
    sum(discounts)::BIGINT AS valid_discount_records, sum(invalid)::BIGINT AS invalid_price_records,
    count(*) FILTER (eligible) AS eligible_games,
    count(*) FILTER (eligible AND NOT discounted) AS censored_games,
    cutoff, bool_and(listed) AS checks_passed
FROM games GROUP BY fetched_at, delivered_rows, cutoff
