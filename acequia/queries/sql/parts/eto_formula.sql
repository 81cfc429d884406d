-- Evapotranspiration from tmean, tmin, tmax and ra.
CASE WHEN tmean + tmin + tmax + ra IS NOT NULL
    THEN greatest(0, 0.0023e0 * (tmean + 17.8e0) * sqrt(greatest(0, tmax - tmin)) * ra)
END
