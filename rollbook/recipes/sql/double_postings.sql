SELECT *, count(*) OVER (PARTITION BY origin, student_id, aid_year, item_type, amount) > 1 AS duplicated
FROM aid_records
