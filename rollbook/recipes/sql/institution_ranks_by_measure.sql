SELECT unit_id, measure, n,
       row_number() OVER (PARTITION BY measure ORDER BY n DESC NULLS LAST, unit_id) AS rank_no
FROM institution_panel UNPIVOT INCLUDE NULLS (
    n FOR measure IN (employees_total_2024, undergrad_total_2024, graduate_total_2024))
