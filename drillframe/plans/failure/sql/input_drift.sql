WITH sensors AS (
    SELECT 'train' AS side, [temperature, pressure] AS point FROM sensor_readings WHERE fault IN (0, 1)
    UNION ALL
    SELECT 'new', [temperature, pressure] FROM sensor_new
),
drilling AS (
    SELECT 'train' AS side, [spp, rop, torque, mud_weight] AS point
    FROM drilling_records
    WHERE failure IN (0, 1)
    UNION ALL
    SELECT 'new', [spp, rop, torque, mud_weight] FROM drilling_new
),
cells AS (
    SELECT side, unnest(names) AS feature, unnest(point) AS value,
        list_bool_and([coalesce(isfinite(x), false) FOR x IN point]) AS is_usable
    FROM (
        SELECT *, ['temperature', 'pressure'] AS names FROM sensors
        UNION ALL
        SELECT *, ['spp', 'rop', 'torque', 'mud_weight'] FROM drilling
    )
),
shares AS (
    SELECT *,
        min(value) FILTER (is_usable AND side = 'train') OVER whole AS lowest,
        max(value) FILTER (is_usable AND side = 'train') OVER whole AS highest,
        count(*) FILTER (is_usable AND side = 'train') OVER so_far
            / nullif(count(*) FILTER (is_usable AND side = 'train') OVER whole, 0)
        - count(*) FILTER (is_usable AND side = 'new') OVER so_far
            / nullif(count(*) FILTER (is_usable AND side = 'new') OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (is_usable AND side = 'train') AS train_rows,
    count(*) FILTER (is_usable AND side = 'new') AS new_rows,
    count(*) FILTER (side = 'new' AND NOT coalesce(isfinite(value), false)) AS new_missing,
    CASE WHEN max(gap) IS NOT NULL
        THEN count(*) FILTER (is_usable AND side = 'new' AND value NOT BETWEEN lowest AND highest)
    END AS new_outside,
    max(abs(gap)) AS distance
FROM unnest(['temperature', 'pressure', 'spp', 'rop', 'torque', 'mud_weight']) AS names(feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
