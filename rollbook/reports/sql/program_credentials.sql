WITH programs AS (
    SELECT DISTINCT maj_cip AS cip_code, maj_desc AS program_name, maj_level AS credential_level
    FROM enrollment
    WHERE term_desc IN ('2022 Fall', '2023 Spring', '2023 Fall', '2024 Spring')
      AND coalesce(maj_cip, maj_desc, maj_level) IS NOT NULL
)
SELECT p.*, a.label AS agency, if(a.label IS NULL, 'N', 'Y') AS accredited,
       'Home State' AS campus_state, if(l.label = 'Meets', 'Y', 'N') AS prepares_for_licensure,
       'N' AS gainful_employment
FROM programs p
LEFT JOIN (FROM lookups WHERE list_name = 'accreditor') a ON a.code IS NOT DISTINCT FROM cip_code
LEFT JOIN (FROM lookups WHERE list_name = 'licensure') l ON l.code IS NOT DISTINCT FROM cip_code
