WITH sizes(source_name, n) AS (
    SELECT 'enrollment', count(*) FROM enrollment GROUP BY student_id, expected_grad_term
    UNION ALL SELECT 'applications', count(*) FROM applications GROUP BY student_id
    UNION ALL SELECT 'completions', count(*) FROM completions GROUP BY student_id, degree_level
    UNION ALL SELECT 'pathways', count(*) FROM rosters WHERE list_name = 'pathways' GROUP BY email
    UNION ALL SELECT unnest(['enrollment', 'applications', 'completions', 'pathways']), NULL
)
SELECT source_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       n_rows - n_keys AS extra_rows, coalesce(max(n), 0) AS largest_group,
       extra_rows = 0 AS is_unique
FROM sizes
GROUP BY source_name
