SELECT row_id, try_cast(regexp_extract(expected_grad_term, '^[0-9]{4}') AS INT)
               - try_cast(regexp_extract(term_desc, '^[0-9]{4}') AS INT) AS years_left
FROM enrollment
