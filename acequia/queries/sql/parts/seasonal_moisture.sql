-- The moisture baseline from obs_date, eto and mean_eto.
40 - 1.5e0 * (eto - mean_eto) + 15 * sin(2 * pi() * dayofyear(obs_date) / 365 - pi() / 2)
