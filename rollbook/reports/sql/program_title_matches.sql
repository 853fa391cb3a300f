WITH spaced AS (
    SELECT DISTINCT program_title,
           regexp_replace(' ' || lower(program_title) || ' ', '[^\p{L}\p{Nd}]+', ' ', 'g') AS text
    FROM completions WHERE program_title IS NOT NULL
), titles AS (
    SELECT program_title, list_distinct([substring(text, n, 3) FOR n IN range(1, length(text) - 1)]) AS grams
    FROM spaced
), uncoded AS (
    SELECT * FROM titles WHERE program_title IN (SELECT program_title FROM completions WHERE cip_code IS NULL)
), coded AS (
    SELECT program_title AS matched_title, cip_code, grams, count(*) AS n_coded
    FROM completions JOIN titles USING (program_title) WHERE cip_code IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT program_title, matched_title, cip_code, n_coded, len(list_intersect(u.grams, c.grams)) AS shared,
           shared / (len(u.grams) + len(c.grams) - shared) AS similarity
    FROM uncoded u, coded c WHERE shared > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY program_title ORDER BY similarity DESC, n_coded DESC, cip_code, matched_title) AS rank_no
    FROM scored WHERE similarity >= 0.5
)
SELECT program_title, matched_title, cip_code, similarity, n_coded, rank_no::INTEGER AS rank_no
FROM uncoded LEFT JOIN ranked USING (program_title)
