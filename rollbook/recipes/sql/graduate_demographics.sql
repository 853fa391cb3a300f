SELECT column_name, category, count(*) AS n,
       round_even(n / (SELECT count(*) FROM completions) * 100 * 100, 0) / 100 AS pct,
       n / sum(n) OVER (PARTITION BY column_name) AS filled_portion
FROM completions UNPIVOT (category FOR column_name IN (gender, race, residency))
GROUP BY column_name, category
