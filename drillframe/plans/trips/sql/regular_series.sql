WITH samples AS (
    SELECT *, epoch_us(sample_time) AS micros
    FROM trip_samples
    WHERE sample_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY well_id, sample_time ORDER BY loaded_at DESC, sample_id DESC
    ) = 1
),
spans AS (
    SELECT *, lead(micros) OVER (PARTITION BY well_id ORDER BY micros) AS next_micros
    FROM samples
),
grid AS (
    SELECT well_id, rigactivitycode, (micros // 300000000 + step) * 300000000 AS grid_micros
    FROM spans, range(8) AS steps(step)
    WHERE grid_micros = micros
        OR grid_micros > micros AND grid_micros < next_micros AND next_micros - micros <= 1800000000
),
points AS (
    SELECT well_id, channel, micros, value,
        lead(micros) OVER along AS next_micros, lead(value) OVER along AS next_value
    FROM samples
    UNPIVOT (value FOR channel IN (depth, hkld_avg, flowout, trippvt, trippull_avg, triprun_avg))
    WHERE isfinite(value)
    WINDOW along AS (PARTITION BY well_id, channel ORDER BY micros)
),
cells AS (
    SELECT grid.*, channel,
        CASE
            WHEN grid_micros = micros THEN value
            WHEN grid_micros < next_micros AND next_micros - micros <= 1800000000
                THEN value + (next_value - value) * (grid_micros - micros) / (next_micros - micros)
        END AS estimate
    FROM grid
    LEFT JOIN points
        ON points.well_id = grid.well_id AND micros BETWEEN grid_micros - 1800000000 AND grid_micros
)
SELECT
    well_id,
    to_timestamp(grid_micros // 1000000) AS grid_time,
    max(estimate) FILTER (channel = 'depth') AS depth,
    max(estimate) FILTER (channel = 'hkld_avg') AS hkld_avg,
    max(estimate) FILTER (channel = 'flowout') AS flowout,
    max(estimate) FILTER (channel = 'trippvt') AS trippvt,
    max(estimate) FILTER (channel = 'trippull_avg') AS trippull_avg,
    max(estimate) FILTER (channel = 'triprun_avg') AS triprun_avg,
    max(rigactivitycode) FILTER (isfinite(rigactivitycode)) AS rigactivitycode
FROM cells
GROUP BY well_id, grid_micros
