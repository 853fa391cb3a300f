SELECT DISTINCT * FROM class_sections
