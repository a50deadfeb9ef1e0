WITH at_start AS (
    SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, true AS began_active
    FROM usable WHERE situacao_cadastral = '02'
)
SELECT update_id, cnpj_basico, cnpj_ordem, cnpj_dv, extracted_at, uf, situacao_cadastral
FROM accepted LEFT JOIN at_start USING (cnpj_basico, cnpj_ordem, cnpj_dv)
WHERE situacao_cadastral IS NOT NULL
QUALIFY situacao_cadastral <> '02' AND coalesce(lag(situacao_cadastral = '02') OVER (
    PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at, update_id
), began_active)
