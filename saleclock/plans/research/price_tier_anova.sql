WITH samples(label, value) AS (SELECT price_tier, log_peak FROM {{price_tier_sample}})
SELECT * FROM {{variance_analysis}}
