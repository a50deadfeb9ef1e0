WITH months AS (SELECT DISTINCT last_day(extracted_at) AS month_end FROM accepted),
versions AS (
    SELECT * FROM months JOIN accepted ON extracted_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, cnpj_basico, cnpj_ordem, cnpj_dv
        ORDER BY extracted_at DESC, update_id DESC
    ) = 1
),
registry AS (
    SELECT month_end, uf, situacao_cadastral FROM versions
    UNION ALL SELECT month_end, uf, situacao_cadastral
    FROM (SELECT unnest((SELECT list(month_end) FROM months)) AS month_end, * FROM usable)
    ANTI JOIN versions USING (month_end, cnpj_basico, cnpj_ordem, cnpj_dv)
)
SELECT month_end, uf, count(*) AS establishments,
    count(*) FILTER (situacao_cadastral = '02') AS active,
    count(*) FILTER (situacao_cadastral <> '02') AS inactive,
    count(*) FILTER (situacao_cadastral IS NULL) AS unknown_status
FROM registry GROUP BY month_end, uf
