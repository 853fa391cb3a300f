SELECT unit_id, if(header LIKE 'undergrad%', 'Undergraduate', 'Graduate') AS level,
       if(contains(header, '_ft_'), 'Full-Time', 'Part-Time') AS study_load, header, students
FROM institution_panel
UNPIVOT INCLUDE NULLS (students FOR header IN (COLUMNS('^(undergrad|graduate)_[fp]t_')))
