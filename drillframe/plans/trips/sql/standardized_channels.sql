WITH finite AS (
    SELECT
        sample_id,
        well_id,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (sample_id, well_id)))
            THEN COLUMNS(* EXCLUDE (sample_id, well_id))
        END
    FROM (SELECT * EXCLUDE (loaded_at, sample_time) FROM trip_samples)
)
SELECT
    sample_id,
    well_id,
    (COLUMNS(* EXCLUDE (sample_id, well_id)) - avg(COLUMNS(* EXCLUDE (sample_id, well_id))) OVER ())
    * coalesce(1 / nullif(stddev_samp(COLUMNS(* EXCLUDE (sample_id, well_id))) OVER (), 0), 0)
FROM finite
