-- The crop coefficient of categorie.
CASE categorie WHEN 1 THEN 0.95e0 WHEN 2 THEN 1.10e0 WHEN 3 THEN 1.20e0 END
