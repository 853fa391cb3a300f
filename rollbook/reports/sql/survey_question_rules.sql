WITH questions AS (
    SELECT entry_id, label, translate(lower(trim(coalesce(label, ''))), '–’', '-''') AS q,
           replace(replace(q, '& other', ''), 'master''s and other', 'master''s') AS g
    FROM lookups
    WHERE list_name = 'survey_question'
), races AS (
    SELECT questions.entry_id, first(k.label ORDER BY k.entry_id) AS race
    FROM questions JOIN lookups k ON list_name = 'race_keyword' AND contains(q, code)
    GROUP BY ALL
)
SELECT entry_id,
       CASE WHEN label LIKE '%Enrollment%' THEN 'enrollment'
            WHEN regexp_matches(label, 'Degree|Certificates') THEN 'degrees'
            WHEN regexp_matches(label, 'Admission|Applications') THEN 'admissions'
            ELSE 'enrollment' END AS dataset,
       q LIKE '%first-time%' AS first_time,
       CASE WHEN regexp_matches(q, 'master|doct|certificate')
                 AND NOT (q LIKE '%master%' AND q LIKE '%doct%')
            THEN list_filter(['CERT', 'COS', 'DOCT', 'EDS', 'MAST', 'SP'], lambda x:
                (q NOT LIKE '%master%' OR x = 'MAST' OR q LIKE '%other%' AND x <> 'DOCT')
                AND (q NOT LIKE '%doct%' OR x = 'DOCT')
                AND (q NOT LIKE '%certificate%' OR x = 'CERT')) END AS levels,
       CASE WHEN (q LIKE '%full-time%') <> (q LIKE '%part-time%')
            THEN if(q LIKE '%full-time%', 'Full-Time', 'Part-Time') END AS study_load,
       CASE WHEN regexp_matches(g, ' (men|women|other|total)')
            THEN list_filter(['F', 'M', 'U', 'X'], lambda x:
                (g NOT LIKE '% men%' OR x = 'M') AND (g NOT LIKE '% women%' OR x = 'F')
                AND (g NOT LIKE '% other%' OR x IN ('U', 'X'))) END AS genders,
       race, q LIKE '%citizens and permanent%' AND races.entry_id IS NULL AS residents_only,
       CASE WHEN q LIKE '%offers%' AND q LIKE '%not accepted%' THEN []
            WHEN q LIKE '%offers%' THEN [1] WHEN q LIKE '%not accepted%' THEN [0] END AS offer_flags,
       regexp_matches(q, 'rural|disability|veteran|first-generation') AS not_tracked
FROM questions LEFT JOIN races USING (entry_id)
