WITH years AS (
    SELECT unit_id, right(header, 4)::INT - 2025 AS x,
           max(n) FILTER (header LIKE 'employees_ft%')
               + max(n) FILTER (header LIKE 'employees_pt%') / 3 AS staff,
           max(n) FILTER (header LIKE 'students_ft%')
               + max(n) FILTER (header LIKE 'students_pt%') / 3 AS students,
           if(students > 0, staff / students, NULL) AS ratio
    FROM (SELECT unit_id, COLUMNS('_20..$') FROM institution_panel)
    UNPIVOT INCLUDE NULLS (n FOR header IN (COLUMNS('_20..$')))
    GROUP BY 1, 2
)
SELECT unit_id, count(ratio)::INT AS n_years, if(n_years >= 3, regr_slope(ratio, x), NULL) AS slope,
       if(n_years >= 3, regr_intercept(ratio, x), NULL) AS ratio_2025
FROM years
GROUP BY unit_id
