SELECT
    count(*) AS test_rows,
    count(*) FILTER (spp >= 3200 AND failure = 1) AS true_pos,
    count(*) FILTER (spp >= 3200 AND failure = 0) AS false_pos,
    count(*) FILTER (spp < 3200 AND failure = 0) AS true_neg,
    count(*) FILTER (spp < 3200 AND failure = 1) AS false_neg,
    coalesce(avg(((spp >= 3200)::INTEGER = failure)::INTEGER), 0) AS accuracy
FROM drilling_records
WHERE spp IS NOT NULL AND rop IS NOT NULL AND torque IS NOT NULL AND isfinite(mud_weight)
    AND failure IN (0, 1)
