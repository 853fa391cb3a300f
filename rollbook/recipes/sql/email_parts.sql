SELECT row_id, trim(string_split(email, '@')[1]) AS account, trim(string_split(email, '@')[-1]) AS domain
FROM enrollment
