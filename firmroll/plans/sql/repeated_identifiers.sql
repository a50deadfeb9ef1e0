WITH keyed AS (
    SELECT [cnpj_basico, cnpj_ordem, cnpj_dv] AS id, * FROM usable
    WHERE cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv) > 1
),
differing AS (
    SELECT id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (
        SELECT id, column_name
        FROM keyed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
        GROUP BY id, column_name HAVING count(DISTINCT [cell]) > 1
    ) JOIN raw_columns USING (column_name)
    GROUP BY id
)
SELECT id[1] AS cnpj_basico, id[2] AS cnpj_ordem, id[3] AS cnpj_dv, count(*) AS row_count,
    count(DISTINCT keyed) AS versions, coalesce(names, '') AS differing_columns
FROM keyed LEFT JOIN differing USING (id)
GROUP BY id, names
