SELECT unit_id, institution_name, students_total_2024,
       row_number() OVER (ORDER BY students_total_2024 DESC NULLS LAST, unit_id)::INT AS rank_no
FROM institution_panel
QUALIFY rank_no <= 20
