SELECT row_id, CASE WHEN program_title ILIKE '%nursing%' THEN 'Health'
                    WHEN regexp_matches(program_title, '(?i)biology|physics') THEN 'Science'
                    WHEN program_title ILIKE '%finance%' THEN 'Business' ELSE 'Other' END AS field
FROM completions
