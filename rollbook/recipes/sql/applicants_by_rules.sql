WITH rules AS (
    SELECT code AS rule_code, list([detail]) FILTER (label = 'degree_level') AS levels,
           list([detail]) FILTER (label = 'gender') AS genders,
           list([detail]) FILTER (label = 'race') AS races
    FROM lookups
    WHERE list_name = 'headcount_rule' AND code IS NOT NULL
    GROUP BY code
    HAVING count(*) FILTER (label NOT IN ('degree_level', 'gender', 'race')) = 0
)
SELECT rule_code, count(DISTINCT student_id) AS applicants
FROM rules
LEFT JOIN applications ON (levels IS NULL OR list_contains(levels, [degree_level]))
                      AND (genders IS NULL OR list_contains(genders, [gender]))
                      AND (races IS NULL OR list_contains(races, [race]))
GROUP BY rule_code
