WITH by_site AS (
    WITH unlabelled AS (SELECT *, site_id AS pool FROM $fields) FROM $labelling
)
SELECT
    site_id,
    count(*) AS n_rows,
    count(by_site.need_score) AS n_scored,
    max(threshold) AS threshold,
    sum(by_site.pump_status)::BIGINT AS n_on,
    sum(overall.pump_status)::BIGINT AS n_on_overall,
    count(*) FILTER (by_site.pump_status <> overall.pump_status) AS n_differing
FROM by_site JOIN $irrigation_labels AS overall USING (row_id)
GROUP BY site_id
