WITH students AS (
    SELECT DISTINCT if(career = 'UGRD', 'UGRD', 'GRAD') AS career, student_id
    FROM enrollment
    WHERE (units_taken > 0 AND NOT isnan(units_taken)
           OR primary_program IN ('MDG', 'MDGN')
           OR form_of_study IN ('International Study - FT', 'International Study - PT',
                                'Domestic Study - FT', 'Domestic Study - PT',
                                'Exchange - Domestic', 'Exchange - International'))
      AND withdraw_cancel IN ('---', 'Withdrew')
      AND audit_only_flag = 'N'
      AND list_filter([[maj_desc, maj_level], [crt_desc, crt_level], [cos_desc, cos_level],
                       [sp_desc, sp_level], [min_desc, min_level], [mj2_desc, mj2_level]],
                      lambda fields: regexp_matches(fields[1], '[^\s\v\x85\p{Z}]'))[1][2]
          IN ('BA', 'BACH', 'CE', 'CERT', 'CO', 'COS', 'DO', 'DOCT', 'ED', 'EDS', 'JD', 'MA',
              'MAST', 'MD')
)
SELECT career, count(*) AS headcount
FROM students s
WHERE NOT EXISTS (FROM rosters r
                  WHERE list_name = 'high_school' AND r.student_id IS NOT DISTINCT FROM s.student_id)
GROUP BY career
