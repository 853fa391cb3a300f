WITH ledger AS (FROM aid_records WHERE origin = 'warehouse')
SELECT student_id, aid_year, item_type, amount, posted_at,
       EXISTS (FROM ledger l WHERE l.student_id IS NOT DISTINCT FROM a.student_id) AS id_found
FROM aid_records a
WHERE origin = 'aid_office' AND aid_year > 2017
  AND NOT EXISTS (FROM ledger l
                  WHERE l.student_id IS NOT DISTINCT FROM a.student_id AND l.aid_year = a.aid_year
                    AND l.item_type IS NOT DISTINCT FROM a.item_type)
