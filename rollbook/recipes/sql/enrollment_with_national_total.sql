SELECT institution_name, undergrad_total_2024, graduate_total_2024, 1 AS part FROM institution_panel
UNION ALL
SELECT 'total', coalesce(sum(undergrad_total_2024), 0)::BIGINT,
       coalesce(sum(graduate_total_2024), 0)::BIGINT, unnest([0, 2])
FROM institution_panel
