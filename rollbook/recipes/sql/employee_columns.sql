SELECT unit_id, COLUMNS('^employees_') FROM institution_panel
