WITH parsed AS (
    SELECT row_id, report, sheet, version_no,
           list_filter(cells, lambda c: c.header = 'SOCSEC1')[1].content AS state_id,
           list_filter(cells, lambda c: c.header ILIKE '%comments%'
                                        AND c.content IS NOT NULL)[1].content AS comments
    FROM error_rows
)
SELECT *, (SELECT first(o.comments ORDER BY o.row_id) FROM parsed o
           WHERE o.report = n.report AND o.sheet = n.sheet AND o.state_id = n.state_id
             AND o.version_no = n.version_no - 1) AS comments_old
FROM parsed n
