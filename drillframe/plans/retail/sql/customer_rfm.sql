WITH customers AS (
    SELECT
        customer_id,
        (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(quantity * unit_price::DECIMAL(28, 3)) AS monetary
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY customer_id
)
SELECT
    *,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev_samp(recency) OVER (), 0), 0)
        AS recency_z,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_samp(frequency) OVER (), 0), 0)
        AS frequency_z,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_samp(monetary) OVER (), 0), 0)
        AS monetary_z
FROM customers
