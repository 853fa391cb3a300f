WITH students AS (
    SELECT student_id, entry_status, degree_level, race, lower(trim(country)) AS country
    FROM enrollment
    WHERE career = 'GRAD' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY list_position(
        ['DOCT', 'MAST', 'EDS', 'CERT', 'SP', 'COS'], degree_level) NULLS LAST, row_id) = 1
), questions AS (
    SELECT entry_id, translate(lower(label), '–’', '-''') AS q, trim(split_part(q, ',', 2)) AS asked
    FROM lookups
    WHERE list_name = 'survey_question' AND label LIKE '%Enrollment%' AND label LIKE '%,%,%'
), aliases AS (
    SELECT code, first(label ORDER BY entry_id) AS spelling
    FROM lookups
    WHERE list_name = 'country_alias'
    GROUP BY code
), counts AS (
    SELECT entry_id, q, count(student_id) AS remaining,
           count(*) FILTER (country = if(code IS NULL, asked, spelling)) AS matching
    FROM questions
    LEFT JOIN aliases ON code = asked
    LEFT JOIN students
           ON (q NOT LIKE '%first-time%' OR entry_status = 'New')
          AND ((q LIKE '%doct%') = (q LIKE '%master%')
               OR degree_level = if(q LIKE '%doct%', 'DOCT', 'MAST')
               OR q LIKE '%master%' AND q LIKE '%other%' AND degree_level IN ('COS', 'EDS', 'CERT', 'SP'))
          AND (q NOT LIKE '%international%' OR race = 'Non-Resident Alien')
    GROUP BY entry_id, q
)
SELECT entry_id,
       CASE WHEN q LIKE '%countries not listed%' THEN 0
            WHEN matching > 0 THEN matching
            WHEN q LIKE '%total international students%' THEN remaining
            WHEN regexp_matches(q, 'saudi arabia|indonesia') THEN 0 END AS headcount,
       if(headcount IS NULL, 'unresolved', 'ok') AS status
FROM counts
