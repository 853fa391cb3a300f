SELECT unit_id, institution_name,
       row_number() OVER (ORDER BY institution_name <> 'Orvanmere University-Main Campus',
                                   institution_name, unit_id) AS "position"
FROM institution_panel
