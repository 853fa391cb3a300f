WITH bands(size_band, band_rank) AS (
    VALUES ('-', 0), ('2-9', 1), ('10-19', 2), ('20-29', 3), ('30-39', 4), ('40-49', 5),
           ('50-99', 6), ('100+', 7)
), classes AS (
    SELECT max(coalesce(band_rank, -1)) FILTER (term_desc = '2024 Fall') AS from_rank,
           max(coalesce(band_rank, -1)) FILTER (term_desc = '2025 Fall') AS to_rank
    FROM class_sections LEFT JOIN bands USING (size_band)
    WHERE class_title IS NOT NULL AND size_band IS NOT NULL
    GROUP BY class_title
    HAVING from_rank IS NOT NULL AND to_rank IS NOT NULL
), counts AS (
    SELECT *, (SELECT count(*) FROM classes WHERE from_rank = band_rank) AS n_before,
           (SELECT count(*) FROM classes WHERE to_rank = band_rank) AS n_after
    FROM bands
)
SELECT *, n_after - n_before AS difference FROM counts
