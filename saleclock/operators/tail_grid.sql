-- Points and weights for integrating a density from a statistic to infinity: the trapezoid rule
-- on a logarithmic scale.
SELECT exp(step / 20) AS beyond, exp(step / 20) / 20 AS weight FROM range(-1600, 1600) steps(step)
