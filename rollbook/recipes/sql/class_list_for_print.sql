SELECT class_title AS "Class", term_desc AS "Term", section_no AS "Section", size_band AS "Size"
FROM class_sections
