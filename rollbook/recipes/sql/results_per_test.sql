SELECT test_id, test_component, count(*) AS n
FROM applications
WHERE test_id IS NOT NULL AND test_component IS NOT NULL
GROUP BY ALL
