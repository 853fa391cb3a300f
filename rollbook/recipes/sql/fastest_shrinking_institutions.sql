SELECT unit_id, students_total_2024 - students_total_2020 AS change,
       row_number() OVER (ORDER BY change, unit_id)::INT AS rank_no
FROM institution_panel
WHERE change < 0
QUALIFY rank_no <= 20
