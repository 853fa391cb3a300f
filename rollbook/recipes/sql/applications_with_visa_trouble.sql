SELECT row_id, student_id, country, visa_status
FROM applications
WHERE visa_status IN ('Pending', 'Refused')
