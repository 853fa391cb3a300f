SELECT report, sheet, count(*) AS n_rows, min(version_no) AS first_version
FROM error_rows
WHERE NOT regexp_full_match(lower(sheet), '[\s\v\x85\p{Z}]*(summary|changelog|warnings|errors'
                                          || '|vcsin xref|comparison summary)[\s\v\x85\p{Z}]*')
  AND NOT EXISTS (FROM lookups WHERE list_name = 'error_code' AND code = sheet)
GROUP BY ALL
