WITH orders AS (
    SELECT
        translate(trim(country, ' '), 'UNITEDKGOM', 'unitedkgom') = 'united kingdom' AS is_uk,
        sum(quantity)::DOUBLE AS units,
        sum(quantity * unit_price::DECIMAL(28, 3))::DOUBLE AS value
    FROM invoice_lines
    WHERE quantity > 0 AND unit_price > 0 AND country IS NOT NULL
        AND left(invoice_no, 1) NOT IN ('C', 'c')
    GROUP BY invoice_no, is_uk
), sides AS (
    SELECT
        measure,
        count(size) FILTER (is_uk) AS uk_orders,
        count(size) FILTER (NOT is_uk) AS other_orders,
        avg(size) FILTER (is_uk) AS uk_mean,
        avg(size) FILTER (NOT is_uk) AS other_mean,
        var_samp(size) FILTER (is_uk) / uk_orders AS uk_error,
        var_samp(size) FILTER (NOT is_uk) / other_orders AS other_error,
        nullif(uk_error + other_error, 0) AS squared_error
    FROM (VALUES ('units'), ('value')) AS measures (measure)
    LEFT JOIN (UNPIVOT orders ON units, value INTO NAME measure VALUE size) USING (measure)
    GROUP BY measure
)
SELECT
    measure,
    uk_orders,
    other_orders,
    uk_mean,
    other_mean,
    (other_mean - uk_mean) / sqrt(squared_error) AS t_statistic,
    squared_error ** 2
        / (uk_error ** 2 / (uk_orders - 1) + other_error ** 2 / (other_orders - 1))
        AS degrees_of_freedom,
    t_statistic > 1.645 AS other_larger
FROM sides
