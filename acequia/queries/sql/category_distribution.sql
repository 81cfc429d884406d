WITH stacked AS (
    SELECT 'soil_days' AS origin, categorie AS code FROM soil_days
    UNION ALL SELECT 'field_days', categorie FROM field_days
    UNION ALL SELECT 'labelled_days', categorie FROM labelled_days
)
SELECT
    table_name,
    categorie,
    count(origin) AS n_rows,
    100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY table_name), 0) AS share_pct,
    list_sort(list_distinct(list(code))) AS codes
FROM unnest(['soil_days', 'field_days', 'labelled_days']) AS listed(table_name)
CROSS JOIN unnest([0, 1, 2, 3]) AS categories(categorie)
LEFT JOIN stacked ON origin = table_name AND categorie = CASE WHEN code IN (1, 2, 3) THEN code ELSE 0 END
GROUP BY table_name, categorie
