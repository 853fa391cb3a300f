FROM class_sections WHERE term_desc IS DISTINCT FROM '2025 Fall'
UNION ALL
SELECT DISTINCT * FROM class_sections WHERE term_desc = '2025 Fall'
