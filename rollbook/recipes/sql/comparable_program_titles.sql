SELECT row_id, replace(translate(lower(trim(program_title)), '–’', '-'''), ' & ', ' and ') AS title
FROM completions
