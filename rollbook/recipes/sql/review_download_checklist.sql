WITH folders AS (
    SELECT DISTINCT split_part(file_path, '/', 2) AS department, split_part(file_path, '/', 3) AS kind,
           split_part(file_path, '/', 4) AS level
    FROM export_files
    WHERE regexp_full_match(file_path, 'review/[^/]+/(enrollment|degree recipients)/[^/]+/[^/]+\.xlsx')
), expected AS (
    SELECT *, unnest(
        ['counts', 'female', 'international', 'minority', 'first generation', 'transfer', 'low income']
        || if(kind = 'degree recipients' AND level = 'phd', ['avg time to deg', 'median time to deg'], [])
    ) AS category
    FROM folders
)
SELECT expected.*, octet_length(content)::INT AS n_bytes
FROM expected
LEFT JOIN export_files ON file_path = concat_ws('/', 'review', department, kind, level, category || '.xlsx')
