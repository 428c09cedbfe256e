SELECT
    id,
    CASE WHEN isfinite(temperature) AND isfinite(pressure) THEN [temperature, pressure] END
        AS features,
    CASE
        WHEN isfinite(temperature) IS NOT TRUE THEN 'temperature'
        WHEN isfinite(pressure) IS NOT TRUE THEN 'pressure'
    END AS bad_feature,
    fault
FROM sensor_readings
