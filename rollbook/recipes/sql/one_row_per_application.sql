FROM applications
QUALIFY row_number() OVER (
    PARTITION BY student_id, reporting_year, career, degree_level, gender, race, country, residency,
                 first_generation, low_income, visa_status, high_school, offer_flag, enrollment_flag,
                 aid_offered
    ORDER BY class_rank NULLS LAST, row_id) = 1
