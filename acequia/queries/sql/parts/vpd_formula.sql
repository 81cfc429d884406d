-- Vapour pressure deficit from tmean and humidite.
CASE WHEN tmean + humidite IS NOT NULL
    THEN greatest(0, 0.6108e0 * exp(17.27e0 * tmean / (tmean + 237.3e0)) * (1 - humidite / 100))
END
