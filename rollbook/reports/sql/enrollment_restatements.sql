WITH snapshots AS (
    SELECT is_frozen, student_id, term_desc, degree_level, row_id, to_json(enrollment) AS fields
    FROM enrollment, (VALUES (true), (false)) sides(is_frozen)
    WHERE NOT is_frozen OR loaded_at < TIMESTAMP '2025-11-01'
    QUALIFY row_number() OVER (
        PARTITION BY is_frozen, student_id, term_desc, degree_level
        ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), compared AS (
    SELECT n.student_id, n.term_desc, n.degree_level, if(o.row_id IS NULL, 'added', 'corrected') AS status,
           o.row_id AS old_row_id, n.row_id AS new_row_id,
           list_sort([
               name FOR name IN json_keys(n.fields)
               IF name NOT IN ('row_id', 'changed_at', 'loaded_at') AND o.row_id IS NOT NULL
               AND json_extract_string(n.fields, name) IS DISTINCT FROM json_extract_string(o.fields, name)
           ]) AS changed_columns
    FROM (FROM snapshots WHERE NOT is_frozen) n LEFT JOIN (FROM snapshots WHERE is_frozen) o
        ON n.student_id IS NOT DISTINCT FROM o.student_id AND n.term_desc IS NOT DISTINCT FROM o.term_desc
        AND n.degree_level IS NOT DISTINCT FROM o.degree_level
)
SELECT * FROM compared WHERE status = 'added' OR len(changed_columns) > 0
