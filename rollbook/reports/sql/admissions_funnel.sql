SELECT high_school, reporting_year, count(DISTINCT student_id) AS applicants,
       count(DISTINCT student_id) FILTER (offer_flag = 1) AS offered,
       count(DISTINCT student_id) FILTER (offer_flag = 1 AND enrollment_flag = 'Y') AS enrolled,
       offered / applicants AS admit_rate, enrolled / nullif(offered, 0) AS yield_rate
FROM applications
WHERE career = 'UGRD' AND student_id IS NOT NULL
GROUP BY high_school, reporting_year
