SELECT DISTINCT student_id, reporting_year
FROM applications
WHERE career = 'UGRD' AND offer_flag = 1
  AND (first_generation = 'Y' OR low_income = 'Y'
       OR race IN ('Hispanic', 'Black or African American', 'American Indian or Alaska Native',
                   'Native Hawaiian or Other Pacific Islander'))
