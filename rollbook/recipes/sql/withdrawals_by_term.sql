SELECT term_desc, count(*) AS n_rows, count(*) FILTER (withdraw_cancel = 'Withdrew') AS n_withdrew,
       count(*) FILTER (withdraw_cancel = 'Cancelled') AS n_cancelled
FROM enrollment
GROUP BY term_desc
