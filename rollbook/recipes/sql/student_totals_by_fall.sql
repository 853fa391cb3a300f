SELECT unit_id, COLUMNS('^students_total_(\d{4})') AS "Fall \1" FROM institution_panel
