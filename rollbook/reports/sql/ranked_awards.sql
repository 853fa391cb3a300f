WITH totals AS (
    SELECT origin, aid_year, student_id, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM aid_records
    WHERE student_id IS NOT NULL AND aid_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY origin, aid_year
                             ORDER BY total_amount DESC, student_id) AS rank_no
FROM totals
