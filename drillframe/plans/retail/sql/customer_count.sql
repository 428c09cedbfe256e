SELECT count(*) AS customers
FROM (SELECT DISTINCT customer_id FROM invoice_lines)
