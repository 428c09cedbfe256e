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
    tripnum,
    count(*) AS samples,
    min(sample_time) AS started_at,
    max(sample_time) AS ended_at,
    arg_min(depth, sample_time) FILTER (isfinite(depth)) AS start_depth,
    arg_max(depth, sample_time) FILTER (isfinite(depth)) AS end_depth,
    max(hkld_max) FILTER (isfinite(hkld_max)) AS max_hookload,
    max(tripoverpull) FILTER (isfinite(tripoverpull)) AS max_overpull,
    arg_max(tripfill - tripexpfill, sample_time)
        FILTER (isfinite(tripfill) AND isfinite(tripexpfill)) AS fill_difference
FROM current_samples
WHERE isfinite(tripnum)
GROUP BY well_id, tripnum
