WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM (SELECT * EXCLUDE (row_id, student_id, primary_name, email, units_taken, changed_at, loaded_at)
          FROM enrollment)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT *, round_even(n / sum(n) OVER (PARTITION BY column_name) * 100 * 100, 0) / 100 AS pct,
       CASE WHEN category IS NOT NULL
            THEN n / sum(n) OVER (PARTITION BY column_name, category IS NULL) END AS filled_portion
FROM counts
