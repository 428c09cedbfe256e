WITH returns AS (
    SELECT stock_code, -sum(quantity) AS units_returned
    FROM invoice_lines
    WHERE quantity < 0
    GROUP BY stock_code
), sales AS (
    SELECT
        stock_code,
        avg(unit_price) AS mean_price,
        sum(quantity)::BIGINT AS units_sold,
        sum(quantity * unit_price::DECIMAL(28, 3)) AS revenue,
        count(DISTINCT invoice_no) AS invoices,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT date_trunc('month', invoice_date))::INTEGER AS active_months
    FROM invoice_lines
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY stock_code
)
SELECT sales.*, coalesce(units_returned, 0) / units_sold AS return_share
FROM sales
LEFT JOIN returns USING (stock_code)
