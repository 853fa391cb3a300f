WITH parsed AS (
    SELECT report, sheet, version_no = 2 AS is_new,
           list_filter(cells, lambda c: c.header = 'SOCSEC1') AS id_cells,
           list_sort(list_distinct(list_filter(cells, lambda c: c.content IS NOT NULL
               AND coalesce(c.header <> 'FAKeyint' AND c.header NOT ILIKE '%comments%', true)))) AS facts
    FROM error_rows
    WHERE version_no IN (1, 2)
      AND NOT regexp_full_match(lower(sheet), '[\s\v\x85\p{Z}]*(summary|changelog|warnings|errors'
                                              || '|vcsin xref|comparison summary)[\s\v\x85\p{Z}]*')
), sheets AS (
    SELECT report, sheet, count(DISTINCT facts) AS n_all,
           count(DISTINCT facts) FILTER (NOT is_new) AS n_old,
           count(DISTINCT facts) FILTER (is_new) AS n_new,
           n_old > 0 AND bool_or(is_new AND len(id_cells) > 0) AND count(*) FILTER (is_new)
               = count(DISTINCT [id_cells[1].content]) FILTER (is_new) AS comparable
    FROM parsed
    GROUP BY report, sheet
), labels AS (
    SELECT code AS sheet, first(label ORDER BY entry_id) FILTER (list_name = 'assignee') AS assigned_to,
           first(label ORDER BY entry_id) FILTER (list_name = 'error_code') AS description
    FROM lookups
    GROUP BY code
)
SELECT report, sheet,
       CASE WHEN n_new = 0 THEN 'Complete' WHEN n_old = 0 THEN 'New Error'
            ELSE 'Recurring error' END AS status,
       if(comparable, n_all - n_new, NULL) AS gone,
       if(comparable, n_old + n_new - n_all, NULL) AS persisting,
       if(comparable, n_all - n_old, NULL) AS added,
       assigned_to, description,
       sheet || ': ' || CASE
           WHEN comparable THEN format('{:,} gone, {:,} still present, {:,} new', gone, persisting, added)
           WHEN n_new = 0 THEN 'all rows are gone'
           WHEN n_old = 0 THEN 'all rows are new'
           ELSE 'still present, but its rows cannot be matched by person' END || '.' AS summary
FROM sheets LEFT JOIN labels USING (sheet)
