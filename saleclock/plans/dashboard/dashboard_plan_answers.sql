SELECT *, (SELECT bool_and(passed) FROM {{validate_analysis_tables}}) AS published
FROM {{plan_answers}}
