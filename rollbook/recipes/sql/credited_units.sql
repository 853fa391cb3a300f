SELECT row_id, if(audit_only_flag = 'Y', 0, units_taken) AS units_taken FROM enrollment
