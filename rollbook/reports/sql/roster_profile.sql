WITH residents AS (
    SELECT race, first_generation, low_income, study_year,
           CASE study_year WHEN 'First-Year' THEN '1' WHEN 'Second-Year' THEN '2'
                WHEN 'Third-Year' THEN '3' WHEN 'Fourth-Year' THEN '4' END AS academic_year
    FROM enrollment
    WHERE term_desc IN ('2024 Fall', '2025 Spring')
      AND email IN (SELECT email FROM rosters WHERE list_name = 'residence')
    QUALIFY row_number() OVER (PARTITION BY email
                               ORDER BY academic_year DESC NULLS FIRST, row_id DESC) = 1
)
SELECT attribute, category, count(*) AS n,
       round_even(count(*) / (SELECT count(*) FROM residents) * 100 * 100, 0) / 100 AS pct
FROM residents UNPIVOT INCLUDE NULLS (category FOR attribute IN (COLUMNS(*)))
GROUP BY attribute, category
