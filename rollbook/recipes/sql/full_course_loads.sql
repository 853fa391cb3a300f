SELECT row_id, student_id, term_desc, units_taken
FROM enrollment
WHERE units_taken >= 12 AND NOT isnan(units_taken)
