WITH folders AS (
    SELECT DISTINCT regexp_replace(file_path, '/[^/]*$', '') AS folder,
           ['counts', 'female', 'international', 'minority', 'first generation', 'transfer', 'low income']
           || if(folder LIKE '%/degree recipients/phd', ['avg time to deg', 'median time to deg'], [])
           AS categories
    FROM export_files
    WHERE regexp_full_match(file_path, 'review/[^/]+/(enrollment|degree recipients)/[^/]+/[^/]+\.xlsx')
), expected AS (
    SELECT folder, unnest(categories) AS category, generate_subscripts(categories, 1) AS place
    FROM folders
)
SELECT folder, count(file_path)::INT AS n_arrived,
       coalesce(list(category ORDER BY place) FILTER (file_path IS NULL), []) AS missing,
       if(n_arrived = count(*), max(modified_at), NULL) AS ready_at
FROM expected LEFT JOIN (FROM export_files WHERE octet_length(content) > 0)
     ON file_path = folder || '/' || category || '.xlsx'
GROUP BY folder
