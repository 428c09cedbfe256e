WITH lines AS (
    SELECT *, left(invoice_no, 1) IN ('C', 'c') AS is_cancellation
    FROM invoice_lines
)
SELECT
    country,
    date_trunc('month', invoice_date)::DATE AS month_start,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT invoice_no) FILTER (is_cancellation) AS cancellations,
    cancellations / invoices AS cancellation_rate,
    coalesce(-sum(quantity * unit_price::DECIMAL(28, 3)) FILTER (is_cancellation), 0)
        AS cancelled_value
FROM lines
GROUP BY country, month_start
