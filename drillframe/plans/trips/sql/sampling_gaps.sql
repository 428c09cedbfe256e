WITH times AS (
    SELECT DISTINCT well_id, tripnum, sample_time
    FROM trip_samples
    WHERE sample_time IS NOT NULL AND isfinite(tripnum)
), neighbours AS (
    SELECT
        well_id,
        tripnum,
        lag(sample_time) OVER (PARTITION BY well_id, tripnum ORDER BY sample_time) AS gap_start,
        sample_time AS gap_end
    FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM neighbours
WHERE gap_seconds > 1800
