SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys, n_rows - n_keys AS extra_rows,
       coalesce(max(n), 0) AS largest_group, extra_rows = 0 AS is_unique
FROM (SELECT count(*) AS n FROM class_sections GROUP BY class_title, term_desc, section_no)
