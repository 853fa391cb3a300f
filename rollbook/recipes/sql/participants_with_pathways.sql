SELECT DISTINCT p.row_id, p.email, w.detail AS pathway
FROM rosters p LEFT JOIN rosters w ON w.email = p.email AND w.list_name = 'pathways'
WHERE p.list_name = 'participants'
