WITH chosen AS (
    SELECT row_id, list_filter([
        ['maj', maj_desc, maj_level, maj_degree, maj_cip],
        ['crt', crt_desc, crt_level, crt_degree, crt_cip],
        ['cos', cos_desc, cos_level, cos_degree, cos_cip],
        ['sp', sp_desc, sp_level, sp_degree, sp_cip],
        ['min', min_desc, min_level, min_degree, min_cip],
        ['mj2', mj2_desc, mj2_level, mj2_degree, mj2_cip]
    ], lambda fields: regexp_matches(fields[2], '[^\s\v\x85\p{Z}]'))[1] AS fields
    FROM enrollment
)
SELECT row_id, fields[1] AS plan_group, fields[2] AS plan_desc, fields[3] AS plan_level,
       fields[4] AS plan_degree, fields[5] AS plan_cip,
       CASE WHEN plan_level IN ('BA', 'BACH', 'CE', 'CERT', 'CO', 'COS', 'DO', 'DOCT', 'ED', 'EDS',
                                'JD', 'MA', 'MAST', 'MD') THEN 'Degree Seeking'
            WHEN plan_level IN ('PND', 'SP', 'PRP') THEN 'Non Degree Seeking' END AS seeking
FROM chosen
