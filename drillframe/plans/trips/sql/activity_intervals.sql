WITH current_samples AS (
    SELECT *
    FROM trip_samples
    WHERE sample_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY well_id, sample_time ORDER BY loaded_at DESC, sample_id DESC
    ) = 1
), marked AS (
    SELECT
        well_id,
        sample_time,
        rigactivitycode,
        CASE WHEN lag(rigactivitycode) OVER well = rigactivitycode
            AND epoch_us(sample_time) - epoch_us(lag(sample_time) OVER well) <= 1800000000
            THEN 0 ELSE 1
        END AS starts
    FROM current_samples
    WHERE isfinite(rigactivitycode)
    WINDOW well AS (PARTITION BY well_id ORDER BY sample_time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY well_id ORDER BY sample_time) AS interval_no
    FROM marked
)
SELECT
    well_id,
    min(sample_time) AS started_at,
    max(sample_time) AS ended_at,
    rigactivitycode,
    count(*) AS samples
FROM numbered
GROUP BY well_id, interval_no, rigactivitycode
