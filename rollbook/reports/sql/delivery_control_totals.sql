WITH cells AS (
    SELECT 'enrollment' AS source_name, student_id, to_json(t) AS fields FROM enrollment t
    UNION ALL SELECT 'applications', student_id, to_json(t) FROM applications t
    UNION ALL SELECT 'completions', student_id, to_json(t) FROM completions t
    UNION ALL SELECT 'aid_records', student_id, to_json(t) FROM aid_records t
), counted AS (
    SELECT *, if(student_id IS NULL, 0, len([1 FOR kind IN json_type(fields, '$.*') IF kind = 'NULL'])) AS n_nulls
    FROM cells
)
SELECT source_name, count(fields) AS n_read, count(fields) - count(student_id) AS n_set_aside,
       count(student_id) AS n_delivered, count(*) FILTER (n_nulls > 0) AS n_incomplete,
       coalesce(sum(n_nulls), 0)::BIGINT AS n_null_cells,
       coalesce(sum(student_id), 0)::DECIMAL(38, 0) AS id_total,
       min(student_id) AS min_id, max(student_id) AS max_id
FROM (VALUES ('enrollment'), ('applications'), ('completions'), ('aid_records')) extracts(source_name)
LEFT JOIN counted USING (source_name)
GROUP BY source_name
