SELECT major,
       CASE test_component WHEN 'VERB' THEN 'ERWS' WHEN 'MATH' THEN 'MTSS'
            ELSE test_component END AS component,
       count(*) AS n_scores, avg(try_cast(score AS DOUBLE)) AS mean_score
FROM completions c JOIN applications a USING (student_id)
WHERE c.degree_level = 'BACH' AND test_id = 'SAT I' AND major IS NOT NULL
  AND test_component IS NOT NULL AND regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *')
GROUP BY ALL
