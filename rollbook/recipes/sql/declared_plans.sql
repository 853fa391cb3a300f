SELECT row_id, coalesce(regexp_matches(maj_desc, '[^\s\v\x85\p{Z}]'), false) AS has_maj,
       coalesce(regexp_matches(min_desc, '[^\s\v\x85\p{Z}]'), false) AS has_min
FROM enrollment
