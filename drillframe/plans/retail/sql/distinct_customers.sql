SELECT DISTINCT customer_id
FROM invoice_lines
