WITH lines AS (
    SELECT file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM retail_files)
), split AS (
    SELECT
        file_path,
        line_no,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM lines
    WHERE line <> '' OR line_no = 1
), header AS (
    SELECT file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM split
    WHERE line_no = 1
), cells AS (
    SELECT
        header.*,
        line_no,
        nullif(nullif(trim(fields[column_no], ' ' || chr(9)), ''), 'NA') AS value
    FROM header
    LEFT JOIN split ON split.file_path = header.file_path AND line_no > 1
)
SELECT
    file_path,
    column_no::INTEGER AS column_no,
    column_name,
    count(value) AS filled,
    count(line_no) - count(value) AS missing,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN count(value) = count_if(
            strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = value
        ) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY file_path, column_no, column_name
