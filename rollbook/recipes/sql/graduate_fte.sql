SELECT unit_id, graduate_ft_2024 + graduate_pt_2024 / 3 AS fte FROM institution_panel
