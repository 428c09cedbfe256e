WITH stacked AS (
    SELECT well_id, channel, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT * EXCLUDE (sample_id, loaded_at, sample_time) FROM trip_samples)
    UNPIVOT INCLUDE NULLS (raw FOR channel IN (COLUMNS(* EXCLUDE (well_id))))
)
SELECT
    well_id,
    channel,
    count(value) AS finite_values,
    count(*) - count(value) AS missing_values,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    count(DISTINCT value) = 1 AS is_constant
FROM stacked
GROUP BY well_id, channel
