WITH sections AS (
    SELECT class_title, term_desc, coalesce(list_position(
        ['-', '2-9', '10-19', '20-29', '30-39', '40-49', '50-99', '100+'], size_band), 0) AS place
    FROM class_sections
    WHERE class_title IS NOT NULL AND size_band IS NOT NULL
), classes AS (
    SELECT max(place) FILTER (term_desc = '2024 Fall') AS earlier,
           max(place) FILTER (term_desc = '2025 Fall') AS later,
           nullif(later, 0) - nullif(earlier, 0) AS change
    FROM sections
    GROUP BY class_title
    HAVING earlier IS NOT NULL AND later IS NOT NULL
), outcomes AS (
    SELECT unnest(['total', 'grew', 'shrank', 'no change']) AS outcome,
           unnest([count(*), count(*) FILTER (change > 0), count(*) FILTER (change < 0),
                   count(*) FILTER (change = 0)]) AS n,
           count(*) AS total
    FROM classes
)
SELECT outcome, n, n / nullif(total, 0) AS portion,
       format('{}: {:,} classes ({})', outcome, n,
              coalesce(format('{:.1f}%', portion * 100), 'n/a')) AS sentence
FROM outcomes
