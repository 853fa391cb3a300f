SELECT term_desc, format('{}: {:,} records, {:,} of them full-time', coalesce(term_desc, 'n/a'),
                         count(*), count(*) FILTER (study_load = 'Full-Time')) AS sentence
FROM enrollment
GROUP BY term_desc
