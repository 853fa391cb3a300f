SELECT unit_id, right(header, 4)::INT AS "year", employees
FROM institution_panel UNPIVOT INCLUDE NULLS (employees FOR header IN (COLUMNS('^employees_total_')))
