SELECT game_id, e.shop.id AS shop, e.deal.price.currency AS currency,
    CASE WHEN regexp_full_match(
        e.timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)'
    ) THEN try_cast(e.timestamp AS TIMESTAMPTZ) END AS observed_at,
    e.deal.price.amount AS deal_price, e.deal.regular.amount AS regular_price,
    e.deal.cut AS discount_pct
FROM (SELECT game_id, unnest(doc) AS e FROM {{parsed_histories}})
