WITH changes AS (
    SELECT withdraw_cancel, changed_at, min(loaded_at) AS first_load, count(*) AS deliveries
    FROM enrollment
    WHERE changed_at IS NOT NULL
    GROUP BY student_id, term_desc, degree_level, withdraw_cancel, changed_at
)
SELECT changed_at::DATE AS change_day, count(*) AS n_changes,
       count(*) FILTER (withdraw_cancel = 'Withdrew') AS n_withdrawals,
       count(*) FILTER (first_load > changed_at + INTERVAL 48 HOURS) AS n_late,
       sum(deliveries - 1)::BIGINT AS n_redelivered
FROM changes
GROUP BY ALL
