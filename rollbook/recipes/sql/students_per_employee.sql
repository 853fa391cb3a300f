SELECT unit_id, round_even(students_total_2024 / nullif(employees_total_2024, 0) * 100, 0) / 100 AS ratio
FROM institution_panel
