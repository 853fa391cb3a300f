WITH versions AS (
    SELECT report, version_no, dense_rank() OVER (PARTITION BY report ORDER BY version_no DESC) AS age
    FROM (SELECT DISTINCT report, version_no FROM error_rows)
), parsed AS (
    SELECT row_id, report, sheet, version_no, age,
           list_filter(cells, lambda c: c.header = 'SOCSEC1')[1].content AS state_id,
           list_filter(cells, lambda c: c.header ILIKE '%comments%'
                                        AND c.content IS NOT NULL)[1].content AS remark
    FROM error_rows JOIN versions USING (report, version_no)
    WHERE NOT regexp_full_match(lower(sheet), '[\s\v\x85\p{Z}]*(summary|changelog|warnings|errors'
                                              || '|vcsin xref|comparison summary)[\s\v\x85\p{Z}]*')
)
SELECT report, sheet, state_id, min(version_no) AS first_version, max(version_no) AS last_version,
       count(DISTINCT version_no)::INT AS n_versions, max(age) - min(age) >= n_versions AS reopened,
       min(age) = 1 AS still_open,
       last(remark ORDER BY version_no, row_id) FILTER (remark IS NOT NULL) AS last_comment
FROM parsed
WHERE state_id IS NOT NULL
GROUP BY report, sheet, state_id
