-- Over `samples(label, value)`, which the enclosing query defines.
WITH quartiles AS (
    SELECT label, quantile_cont(value::DOUBLE, 0.25) AS q1,
        quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM samples
    GROUP BY label
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM samples JOIN quartiles USING (label)
    WHERE value IS NOT NULL
)
SELECT label, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS lowest,
    q1, median, q3, max(value) AS highest,
    min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
    max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM fenced
GROUP BY label, q1, median, q3
