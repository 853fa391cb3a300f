WITH bands(size_band, band_rank) AS (
    VALUES ('-', 0), ('2-9', 1), ('10-19', 2), ('20-29', 3), ('30-39', 4), ('40-49', 5),
           ('50-99', 6), ('100+', 7)
), largest AS (
    SELECT class_title, term_desc, arg_max(size_band, band_rank) AS band, max(band_rank) AS band_rank
    FROM class_sections JOIN bands USING (size_band)
    GROUP BY ALL
), moves AS (
    SELECT class_title, f.band AS from_band, t.band AS to_band,
           t.band_rank - f.band_rank AS band_change
    FROM largest f JOIN largest t USING (class_title)
    WHERE f.term_desc = '2024 Fall' AND t.term_desc = '2025 Fall' AND f.band <> t.band
)
SELECT if(band_change > 0, 'increase', 'decrease') AS direction,
       row_number() OVER (PARTITION BY band_change > 0
                          ORDER BY abs(band_change) DESC, class_title)::INT AS rank_no, *
FROM moves
QUALIFY rank_no <= 20
