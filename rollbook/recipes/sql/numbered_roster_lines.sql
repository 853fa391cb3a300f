SELECT row_id, list_name, file_name,
       row_number() OVER (PARTITION BY list_name, file_name ORDER BY row_id) AS line_no
FROM rosters
