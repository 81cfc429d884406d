-- The radiation of each site that has a latitude, on each day of a year.
SELECT
    site_id,
    day_of_year,
    radians(latitude) AS lat,
    2 * pi() * day_of_year / 365 AS a,
    0.409e0 * sin(a - 1.39e0) AS d,
    acos(greatest(-1, least(1, -tan(lat) * tan(d)))) AS w,
    w * sin(lat) * sin(d) + cos(lat) * cos(d) * sin(w) AS exposure,
    greatest(0, 1440 / pi() * 0.082e0 * (1 + 0.033e0 * cos(a)) * exposure) AS ra
FROM sites, range(1, 367) AS calendar(day_of_year)
WHERE isfinite(latitude)
