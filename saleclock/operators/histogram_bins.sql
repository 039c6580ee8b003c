-- Over `samples(measure, value, bin_count, unit)`, which the enclosing query defines.
WITH ranges AS (
    SELECT measure, bin_count, unit, min(value)::HUGEINT AS low, max(value)::HUGEINT AS high
    FROM samples
    WHERE value IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT measure, 1 + CASE
        WHEN low = high THEN bin_count // 2
        ELSE least((value - low) * bin_count // (high - low), bin_count - 1)
    END AS bin_number, count(*) AS n
    FROM samples JOIN ranges USING (measure, bin_count)
    WHERE value IS NOT NULL
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, bin_count)) AS bin_number,
        2 * low - if(low = high, unit, 0) AS twice_low,
        2 * high + if(low = high, unit, 0) - twice_low AS twice_span
    FROM ranges
)
SELECT measure, bins.bin_number::INTEGER AS bin_number, bin_count,
    (twice_low * bin_count + twice_span * (bins.bin_number - 1)) / 2 / unit / bin_count AS bin_low,
    (twice_low * bin_count + twice_span * bins.bin_number) / 2 / unit / bin_count AS bin_high,
    coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (measure, bin_number)
