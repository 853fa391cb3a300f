WITH members AS (
    SELECT unit_id, institution_name, unnest(CASE
        WHEN institution_name = 'Orvanmere University-Main Campus' THEN ['state', 'other']
        WHEN institution_name IN (SELECT label FROM lookups WHERE list_name = 'state_peer')
            THEN ['state']
        ELSE ['other'] END) AS peer_group
    FROM institution_panel
), cells AS (
    FROM (SELECT unit_id, COLUMNS('_20..$') FROM institution_panel)
    UNPIVOT INCLUDE NULLS (n FOR header IN (COLUMNS('_20..$')))
), years AS (
    SELECT unit_id, right(header, 4)::INT AS report_year,
           max(n) FILTER (header LIKE 'employees_ft%')
               + max(n) FILTER (header LIKE 'employees_pt%') / 3 AS staff_fte,
           max(n) FILTER (header LIKE 'students_ft%')
               + max(n) FILTER (header LIKE 'students_pt%') / 3 AS student_fte
    FROM cells
    GROUP BY ALL
)
SELECT peer_group, unit_id, report_year,
       dense_rank() OVER (PARTITION BY peer_group
                          ORDER BY institution_name <> 'Orvanmere University-Main Campus',
                                   unit_id) AS list_no,
       institution_name, staff_fte, student_fte,
       round_even(staff_fte / nullif(student_fte, 0) * 100, 0) / 100 AS ratio
FROM members JOIN years USING (unit_id)
