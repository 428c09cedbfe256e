WITH uk AS (
    SELECT
        invoice_date,
        quantity,
        quantity * unit_price::DECIMAL(28, 3) AS amount,
        unnest(['week', 'month', 'quarter']) AS grain
    FROM invoice_lines
    WHERE translate(trim(country, ' '), 'UNITEDKGOM', 'unitedkgom') = 'united kingdom'
        AND invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
)
SELECT
    grain,
    date_trunc(grain, invoice_date)::DATE AS period_start,
    count(*) AS line_count,
    sum(amount) AS revenue,
    coalesce(-sum(amount) FILTER (quantity < 0), 0) AS refunds
FROM uk
GROUP BY grain, period_start
