SELECT student_id, row_id, degree_level, major
FROM completions
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY list_position(
    ['DOCT', 'MD', 'JD', 'MAST', 'EDS', 'CERT', 'SP', 'COS', 'BACH', 'PRP', 'PND'],
    degree_level) NULLS LAST, row_id) = 1
