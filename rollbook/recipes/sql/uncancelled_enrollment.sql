SELECT row_id, student_id, term_desc, withdraw_cancel
FROM enrollment
WHERE withdraw_cancel IS DISTINCT FROM 'Cancelled'
