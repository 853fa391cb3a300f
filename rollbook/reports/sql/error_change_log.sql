WITH parsed AS (
    SELECT row_id, report, sheet, version_no,
           list_filter(cells, lambda c: c.header = 'SOCSEC1') AS id_cells,
           id_cells[1].content AS state_id,
           list_filter(cells, lambda c: c.header ILIKE '%comments%'
                                        AND c.content IS NOT NULL)[1].content AS remark,
           list_sort(list_distinct(list_filter(cells, lambda c: c.content IS NOT NULL
               AND coalesce(c.header <> 'FAKeyint' AND c.header NOT ILIKE '%comments%', true)))) AS facts
    FROM error_rows
    WHERE NOT regexp_full_match(lower(sheet), '[\s\v\x85\p{Z}]*(summary|changelog|warnings|errors'
                                              || '|vcsin xref|comparison summary)[\s\v\x85\p{Z}]*')
), earlier AS (
    FROM parsed WHERE version_no = 1
), later AS (
    FROM parsed WHERE version_no = 2
), sheets AS (
    SELECT report, sheet,
           bool_or(len(id_cells) > 0) AND count(*) = count(DISTINCT [state_id]) AS comparable
    FROM later SEMI JOIN earlier USING (report, sheet)
    GROUP BY ALL
), shown AS (
    SELECT *, coalesce(NOT comparable AND sheet IN (SELECT code FROM lookups
                                                    WHERE list_name = 'merge_sheet'), false) AS merged,
           row_number() OVER (PARTITION BY report, sheet, facts, remark ORDER BY row_id) AS copy_no
    FROM later LEFT JOIN sheets USING (report, sheet)
)
SELECT row_id, report, sheet, state_id,
       CASE WHEN comparable THEN if(EXISTS (
           FROM earlier e WHERE e.report = s.report AND e.sheet = s.sheet AND e.facts = s.facts
       ), 'No', 'Yes') END AS new_error,
       CASE WHEN comparable OR merged THEN (
           SELECT first(remark ORDER BY row_id) FROM earlier e
           WHERE e.report = s.report AND e.sheet = s.sheet
             AND e.state_id IS NOT DISTINCT FROM s.state_id
       ) END AS old_comment,
       remark AS new_comment
FROM shown s
WHERE NOT merged OR copy_no = 1
