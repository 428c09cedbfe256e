SELECT spp, rop, torque, mud_weight, failure
FROM drilling_records
WHERE spp IS NOT NULL AND rop IS NOT NULL AND torque IS NOT NULL AND isfinite(mud_weight)
    AND failure IN (0, 1)
