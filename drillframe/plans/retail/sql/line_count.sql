SELECT count(*) AS line_count
FROM invoice_lines
