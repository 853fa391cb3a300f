SELECT major, count(*) AS n, round_even(n / sum(n) OVER () * 100 * 100, 0) / 100 AS pct
FROM completions
GROUP BY major
