SELECT row_id, email,
       if(email IN (SELECT coalesce(computing_id, email) FROM rosters WHERE list_name = 'council'),
          'Yes', 'No') AS council
FROM rosters
WHERE list_name = 'participants'
