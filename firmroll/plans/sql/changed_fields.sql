WITH base_cells AS (
    FROM (
        SELECT update_id, usable.* FROM usable JOIN latest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    ) UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE (update_id))))
),
new_cells AS (
    FROM latest UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, extracted_at, received_at)))
    )
),
compared AS (
    SELECT update_id,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (differs), '') AS names
    FROM (
        SELECT update_id, column_name, bool_and(cell IS DISTINCT FROM was) AS differs
        FROM new_cells JOIN base_cells USING (update_id, column_name) GROUP BY ALL
    ) JOIN raw_columns USING (column_name)
    GROUP BY update_id
),
counted AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS versions FROM accepted GROUP BY ALL
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, update_id,
    CASE WHEN names IS NULL THEN 'new' WHEN names = '' THEN 'unchanged' ELSE 'changed' END
        AS change_type,
    coalesce(names, '') AS changed_columns, versions
FROM latest JOIN counted USING (cnpj_basico, cnpj_ordem, cnpj_dv)
LEFT JOIN compared USING (update_id)
