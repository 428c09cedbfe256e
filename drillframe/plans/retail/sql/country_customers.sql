SELECT country, count(DISTINCT customer_id) AS country_count
FROM invoice_lines
GROUP BY country
