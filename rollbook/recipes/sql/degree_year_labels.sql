SELECT row_id, CASE WHEN reporting_year BETWEEN 0 AND 9999
                    THEN printf('%02d-%02d', reporting_year // 100, reporting_year % 100) END AS year_label
FROM completions
