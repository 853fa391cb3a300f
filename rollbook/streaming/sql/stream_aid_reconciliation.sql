SELECT student_id, aid_year, item_type, posted_at, count(*) AS copies
FROM aid_records a
WHERE origin = 'aid_office' AND student_id IS NOT NULL AND aid_year IS NOT NULL
  AND item_type IS NOT NULL AND posted_at IS NOT NULL
  AND NOT EXISTS (FROM aid_records w
                  WHERE w.origin = 'warehouse' AND w.student_id = a.student_id
                    AND w.aid_year = a.aid_year AND w.item_type = a.item_type
                    AND w.posted_at BETWEEN a.posted_at AND a.posted_at + INTERVAL 168 HOURS)
GROUP BY ALL
