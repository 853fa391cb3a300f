WITH sources AS (
    SELECT 'Adm' AS kind, career, reporting_year, to_json(a) AS fields FROM applications a
    UNION ALL
    SELECT 'Comp', career, reporting_year, to_json(c) FROM completions c WHERE reporting_year <> 2526
), templates AS (
    SELECT code AS sheet, list(label) AS labels
    FROM lookups
    WHERE list_name = 'template_column'
    GROUP BY code
    HAVING count(label) = count(*)
), filled AS (
    SELECT sheet, reporting_year, fields, labels,
           unnest(['all'] || list_intersect(labels, ['degree_level', 'residency', 'first_generation',
                                                     'low_income', 'test_id', 'cip_code'])) AS breakdown
    FROM sources JOIN templates ON sheet = printf('Template_%s%s%02d-%02d', left(career, 2), kind,
                                                  reporting_year // 100, reporting_year % 100)
    WHERE career IN ('UGRD', 'GRAD') AND reporting_year IN (1920, 2021, 2122, 2223, 2324, 2425, 2526)
      AND list_has_all(json_keys(fields), labels)
)
SELECT sheet, reporting_year,
       if('race' IN labels, fields ->> 'race', NULL) AS race,
       if('gender' IN labels, fields ->> 'gender', NULL) AS gender,
       breakdown, if(breakdown = 'all', 'all', fields ->> breakdown) AS category, count(*) AS n_rows,
       (sum(if((fields ->> 'offer_flag') = '1', 1, 0))
           FILTER ('offer_flag' IN labels))::BIGINT AS n_offered,
       (sum(if((fields ->> 'enrollment_flag') = 'Y', 1, 0))
           FILTER ('enrollment_flag' IN labels))::BIGINT AS n_enrolled
FROM filled
GROUP BY ALL
