SELECT major, degree_level, count(*) AS n,
       row_number() OVER (ORDER BY n DESC, major NULLS LAST, degree_level NULLS LAST)::INT AS rank_no
FROM completions
GROUP BY major, degree_level
QUALIFY rank_no <= 20
