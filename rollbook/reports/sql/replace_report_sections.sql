SELECT aid_year, origin, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM aid_records
WHERE origin = 'aid_office' AND coalesce(aid_year NOT IN (2017, 2024, 2025), true)
   OR origin = 'warehouse' AND aid_year IN (2024, 2025)
GROUP BY ALL
