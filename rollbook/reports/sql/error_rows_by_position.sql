WITH lines AS (
    SELECT report, sheet, version_no, row_id,
           row_number() OVER (PARTITION BY report, sheet, version_no ORDER BY row_id) AS line_no,
           list_filter(cells, lambda c: c.header = 'SOCSEC1')[1].content AS state_id
    FROM error_rows
)
SELECT report, sheet, line_no, o.row_id AS old_row_id, n.row_id AS new_row_id,
       o.state_id = n.state_id AS same_person
FROM (FROM lines WHERE version_no = 1) o
FULL JOIN (FROM lines WHERE version_no = 2) n USING (report, sheet, line_no)
