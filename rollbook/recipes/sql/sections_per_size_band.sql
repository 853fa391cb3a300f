SELECT size_band, "rank", (SELECT count(*) FROM class_sections s WHERE s.size_band = b.size_band) AS n
FROM (VALUES ('-', 0), ('2-9', 1), ('10-19', 2), ('20-29', 3), ('30-39', 4), ('40-49', 5),
             ('50-99', 6), ('100+', 7)) b(size_band, "rank")
