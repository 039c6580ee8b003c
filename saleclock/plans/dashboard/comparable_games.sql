SELECT plan_id, game_id,
    row_number() OVER (PARTITION BY plan_id ORDER BY days_to_first_discount NULLS LAST, game_id)
        AS list_rank,
    title, release_year, release_price_usd, steam_review_score, days_to_first_discount,
    first_discount_pct
FROM {{plan_matches}}
