SELECT
    row_number() OVER (
        ORDER BY
            invoice_date NULLS LAST, invoice_no NULLS LAST, stock_code NULLS LAST,
            description NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST,
            customer_id NULLS LAST, country NULLS LAST
    )::INTEGER AS row_no,
    *
FROM invoice_lines
QUALIFY row_no <= 100
