WITH records AS (
    SELECT email FROM enrollment WHERE term_desc IN ('2024 Fall', '2025 Spring')
)
SELECT row_id, email,
       EXISTS (FROM records e
               WHERE lower(trim(e.email, ' ')) = lower(trim(r.email, ' '))) AS near_match
FROM rosters r
WHERE list_name = 'residence' AND NOT EXISTS (FROM records e WHERE e.email = r.email)
