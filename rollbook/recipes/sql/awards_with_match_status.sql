SELECT student_id, aid_year, item_type, amount,
       if(bool_or(origin = 'warehouse') OVER (PARTITION BY student_id, aid_year, item_type),
          'both', 'left_only') AS found_in
FROM aid_records
QUALIFY origin = 'aid_office'
