SELECT row_id, CASE test_component WHEN 'VERB' THEN 'ERWS' WHEN 'MATH' THEN 'MTSS'
                    ELSE test_component END AS component
FROM applications
