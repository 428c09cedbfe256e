WITH descriptions AS (
    SELECT stock_code, description
    FROM invoice_lines
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
), products AS (
    SELECT
        stock_code,
        -(sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned,
        count(*) FILTER (quantity < 0) AS return_lines,
        coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold
    FROM invoice_lines
    GROUP BY stock_code
    HAVING return_lines > 0
)
SELECT
    stock_code,
    description,
    units_returned,
    return_lines,
    units_sold,
    rank() OVER (ORDER BY units_returned DESC) AS return_rank
FROM products
LEFT JOIN descriptions USING (stock_code)
