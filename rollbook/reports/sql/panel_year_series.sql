WITH cells AS (
    SELECT unit_id, split_part(header, '_', 1) AS population,
           split_part(header, '_', 2) AS attendance, right(header, 4)::INT AS report_year, headcount
    FROM (SELECT unit_id, COLUMNS('_20..$') FROM institution_panel)
    UNPIVOT INCLUDE NULLS (headcount FOR header IN (COLUMNS('_20..$')))
)
SELECT *, headcount - lag(headcount) OVER (PARTITION BY unit_id, population, attendance
                                           ORDER BY report_year) AS year_change
FROM cells
