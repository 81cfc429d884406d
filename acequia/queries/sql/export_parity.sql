WITH exported AS (
    WITH cases AS (
        SELECT *, row_id AS case_id FROM $labelled
    ), models AS (
        SELECT
            model_id,
            0 AS status_base,
            0 AS volume_base,
            [round(x, 8)::FLOAT::DOUBLE FOR x IN scaler_means] AS scaler_means,
            [round(x, 8)::FLOAT::DOUBLE FOR x IN scaler_scales] AS scaler_scales
        FROM model_bundles
    ), nodes AS (
        SELECT
            * REPLACE (
                round(leaf_value, 6)::FLOAT::DOUBLE AS leaf_value,
                [round(x, 6)::FLOAT::DOUBLE FOR x IN low] AS low,
                [round(x, 6)::FLOAT::DOUBLE FOR x IN high] AS high
            )
        FROM $tree_nodes
    )
    SELECT case_id, model_id, log_odds AS status_leaves, volume_raw AS volume_leaves FROM $decisions
), compared AS (
    SELECT
        model_id,
        export_variant,
        p_on,
        1 / (1 + exp(-(kept * status_base + status_leaves))) AS exported_p_on,
        abs(kept * volume_base + volume_leaves - volume_raw) AS volume_difference
    FROM model_bundles
    CROSS JOIN (VALUES ('with_base', 1), ('without_base', 0)) AS variants(export_variant, kept)
    LEFT JOIN (FROM $scored_by_all JOIN exported USING (case_id, model_id)) USING (model_id)
)
SELECT
    model_id,
    export_variant,
    count(p_on) AS n_rows,
    count(*) FILTER ((p_on >= 0.5) <> (exported_p_on >= 0.5)) AS n_status_differs,
    max(abs(p_on - exported_p_on)) AS max_p_difference,
    max(volume_difference) AS max_volume_difference
FROM compared
GROUP BY ALL
