WITH current_samples AS (
    SELECT *
    FROM trip_samples
    WHERE sample_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY well_id, sample_time ORDER BY loaded_at DESC, sample_id DESC
    ) = 1
)
SELECT
    well_id,
    to_timestamp(floor(epoch(sample_time) / 3600) * 3600) AS hour_start,
    count(*) AS samples,
    avg(hkld_avg) FILTER (isfinite(hkld_avg)) AS mean_hookload,
    avg(flowout) FILTER (isfinite(flowout)) AS mean_flowout,
    min(hkld_min) FILTER (isfinite(hkld_min)) AS min_hookload,
    max(hkld_max) FILTER (isfinite(hkld_max)) AS max_hookload,
    arg_max(depth, sample_time) FILTER (isfinite(depth)) AS last_depth
FROM current_samples
GROUP BY well_id, hour_start
