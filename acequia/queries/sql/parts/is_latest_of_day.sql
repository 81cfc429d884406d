-- For QUALIFY: the row is dated, and the last loaded of its site and day.
obs_date IS NOT NULL AND row_number() OVER (PARTITION BY site_id, obs_date ORDER BY row_id DESC) = 1
