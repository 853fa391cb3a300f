SELECT row_id, degree_level,
       list_position(['DOCT', 'MAST', 'EDS', 'CERT', 'SP', 'COS'], degree_level) - 1 AS level_rank
FROM completions
