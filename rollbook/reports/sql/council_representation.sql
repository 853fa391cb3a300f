WITH students AS (
    SELECT lower(trim(email, ' ')) AS address, school
    FROM enrollment
    WHERE term_desc = '2025 Spring' AND address <> ''
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY row_id DESC) = 1
), marked AS (
    SELECT school,
           address IN (SELECT lower(trim(coalesce(computing_id, email), ' '))
                       FROM rosters WHERE list_name = 'council') AS sits,
           address IN (SELECT lower(trim(email, ' '))
                       FROM rosters WHERE list_name = 'participants') AS serves
    FROM students
)
SELECT school, count(*) AS n_students, count(*) FILTER (sits) AS n_members,
       count(*) FILTER (serves) AS n_participants, count(*) FILTER (sits AND serves) AS n_both,
       n_members / n_students AS overall_rate, n_both / nullif(n_participants, 0) AS participant_rate
FROM marked
GROUP BY school
