WITH rules AS (
    SELECT code AS rule_code,
           bool_or(label NOT IN ('term_desc', 'degree_level', 'gender', 'race', 'entry_status',
                                 'study_load')) AS untracked,
           list([detail]) FILTER (label = 'term_desc') AS terms,
           list([detail]) FILTER (label = 'degree_level') AS levels,
           list([detail]) FILTER (label = 'gender') AS genders,
           list([detail]) FILTER (label = 'race') AS races,
           list([detail]) FILTER (label = 'entry_status') AS entries,
           list([detail]) FILTER (label = 'study_load') AS loads
    FROM lookups
    WHERE list_name = 'headcount_rule' AND code IS NOT NULL
    GROUP BY code
), counts AS (
    SELECT rule_code, count(DISTINCT student_id) AS students
    FROM rules, enrollment
    WHERE (terms IS NULL OR list_contains(terms, [term_desc]))
      AND (levels IS NULL OR list_contains(levels, [degree_level]))
      AND (genders IS NULL OR list_contains(genders, [gender]))
      AND (races IS NULL OR list_contains(races, [race]))
      AND (entries IS NULL OR list_contains(entries, [entry_status]))
      AND (loads IS NULL OR list_contains(loads, [study_load]))
    GROUP BY rule_code
)
SELECT rule_code, if(untracked, NULL, coalesce(students, 0)) AS headcount,
       if(untracked, 'not_tracked', 'ok') AS status
FROM rules LEFT JOIN counts USING (rule_code)
