WITH records AS {{classified_records}}
SELECT count(*) AS resolved_games,
    (SELECT count(*) FROM game_history) AS source_price_records,
    (SELECT count(*) FROM records) AS distinct_price_records,
    (SELECT count(*) FROM records WHERE record_status = 'valid_discount') AS valid_discount_records,
    (SELECT count(*) FROM records WHERE record_status = 'invalid') AS invalid_price_records,
    count(*) FILTER (discount_timing_eligible) AS eligible_games,
    count(*) FILTER (right_censored) AS censored_games,
    (SELECT max(observed_at) FROM game_history) AS cutoff,
    (SELECT bool_and(passed) FROM {{validate_analysis_tables}}) AS published
FROM {{game_discount_summary}}
