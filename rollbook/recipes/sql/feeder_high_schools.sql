SELECT DISTINCT high_school FROM applications WHERE high_school IS NOT NULL
