SELECT file_path,
       row_number() OVER (PARTITION BY parse_dirpath(file_path, 'forward_slash')
                          ORDER BY modified_at, file_path) AS turn,
       (['counts', 'female', 'international', 'minority', 'first generation', 'transfer', 'low income']
        || if(file_path LIKE '%/degree recipients/phd/%', ['avg time to deg', 'median time to deg'], [])
       )[turn] AS name_by_turn,
       coalesce(ends_with(file_path, '/' || name_by_turn || '.xlsx'), false) AS agrees
FROM export_files
WHERE regexp_full_match(file_path, 'review/[^/]+/(enrollment|degree recipients)/[^/]+/[^/]+\.xlsx')
