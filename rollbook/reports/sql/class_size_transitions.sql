WITH bands(size_band, band_rank) AS (
    VALUES ('-', 0), ('2-9', 1), ('10-19', 2), ('20-29', 3), ('30-39', 4), ('40-49', 5),
           ('50-99', 6), ('100+', 7)
), classes AS (
    SELECT max(band_rank) FILTER (term_desc = '2024 Fall') AS from_rank,
           max(band_rank) FILTER (term_desc = '2025 Fall') AS to_rank
    FROM class_sections JOIN bands USING (size_band)
    WHERE class_title IS NOT NULL
    GROUP BY class_title
)
SELECT f.size_band AS from_band, t.size_band AS to_band,
       (SELECT count(*) FROM classes WHERE from_rank = f.band_rank AND to_rank = t.band_rank) AS n
FROM bands f, bands t
