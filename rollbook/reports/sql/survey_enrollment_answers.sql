WITH students AS (
    SELECT entry_status, degree_level, study_load, gender, race
    FROM enrollment
    WHERE career = 'GRAD' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY list_position(
        ['DOCT', 'MAST', 'EDS', 'CERT', 'SP', 'COS'], degree_level) NULLS LAST, row_id) = 1
), questions AS (
    SELECT entry_id, translate(lower(trim(label)), '–’', '-''') AS q,
           replace(replace(q, '& other', ''), 'master''s and other', 'master''s') AS g
    FROM lookups
    WHERE list_name = 'survey_question' AND label LIKE '%Enrollment%' AND label NOT LIKE '%,%,%'
), raced AS (
    SELECT *, (SELECT first([label] ORDER BY entry_id) FROM lookups
               WHERE list_name = 'race_keyword' AND contains(q, code)) AS races
    FROM questions
), counts AS (
    SELECT entry_id, q, (
        SELECT count(*) FROM students
        WHERE (q NOT LIKE '%first-time%' OR entry_status = 'New')
          AND ((q LIKE '%doct%') = (q LIKE '%master%')
               OR degree_level = if(q LIKE '%doct%', 'DOCT', 'MAST')
               OR q LIKE '%master%' AND q LIKE '%other%' AND degree_level IN ('COS', 'EDS', 'CERT', 'SP'))
          AND ((q LIKE '%full-time%') = (q LIKE '%part-time%')
               OR study_load = if(q LIKE '%full-time%', 'Full-Time', 'Part-Time'))
          AND if(races IS NOT NULL, race = races[1],
                 q NOT LIKE '%citizens and permanent%' OR race IS DISTINCT FROM 'Non-Resident Alien')
          AND (g NOT LIKE '% men%' OR gender = 'M') AND (g NOT LIKE '% women%' OR gender = 'F')
          AND (g NOT LIKE '% other%' OR gender IN ('X', 'U'))
          AND (g NOT LIKE '% total%' OR gender IN ('M', 'F', 'X', 'U'))
    ) AS n, (SELECT count(*) FROM students) AS everyone
    FROM raced
)
SELECT entry_id, if(n < everyone OR q LIKE '%total total%', n, NULL) AS headcount,
       if(headcount IS NULL, 'unresolved', 'ok') AS status
FROM counts
