WITH records AS (
    SELECT aid_year, count(*) FILTER (origin = 'aid_office') AS a,
           count(*) FILTER (origin = 'warehouse') AS b
    FROM aid_records
    WHERE origin IN ('aid_office', 'warehouse')
    GROUP BY aid_year, student_id, item_type, amount
)
SELECT aid_year, sum(least(a, b))::BIGINT AS matched, sum(greatest(a - b, 0))::BIGINT AS office_only,
       sum(greatest(b - a, 0))::BIGINT AS warehouse_only, bool_and(a = b) AS is_equal
FROM records
GROUP BY aid_year
