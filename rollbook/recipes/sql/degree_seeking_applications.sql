SELECT row_id,
       CASE WHEN degree_level IN ('BA', 'BACH', 'CE', 'CERT', 'CO', 'COS', 'DO', 'DOCT', 'ED', 'EDS',
                                  'JD', 'MA', 'MAST', 'MD') THEN 'Degree Seeking'
            WHEN degree_level IN ('PND', 'SP', 'PRP') THEN 'Non Degree Seeking' END AS seeking
FROM applications
