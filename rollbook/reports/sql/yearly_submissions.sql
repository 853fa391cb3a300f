WITH sources AS (
    SELECT 'Adm' AS kind, career, reporting_year, row_id, to_json(a) AS fields FROM applications a
    UNION ALL
    SELECT 'Comp', career, reporting_year, row_id, to_json(c) FROM completions c
    WHERE reporting_year <> 2526
), templates AS (
    SELECT code AS sheet, list(label ORDER BY entry_id) AS labels
    FROM lookups
    WHERE list_name = 'template_column'
    GROUP BY code
    HAVING count(label) = count(*)
)
SELECT sheet, row_id, list_transform(labels, lambda label: fields ->> label) AS field_values
FROM sources JOIN templates ON sheet = printf('Template_%s%s%02d-%02d', left(career, 2), kind,
                                              reporting_year // 100, reporting_year % 100)
WHERE career IN ('UGRD', 'GRAD') AND reporting_year IN (1920, 2021, 2122, 2223, 2324, 2425, 2526)
  AND list_has_all(json_keys(fields), labels)
