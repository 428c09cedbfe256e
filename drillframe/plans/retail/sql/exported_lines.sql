SELECT
    nullif(invoice_no, '') AS invoice_no,
    nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description,
    quantity::VARCHAR AS quantity,
    strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date,
    unit_price::VARCHAR AS unit_price,
    customer_id::VARCHAR AS customer_id,
    nullif(country, '') AS country
FROM invoice_lines
