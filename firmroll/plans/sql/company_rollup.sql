SELECT cnpj_basico, count(*) AS row_count, count(DISTINCT cnpj_ordem) AS establishments,
    count(DISTINCT cnpj_ordem) FILTER (ativo) AS active_establishments,
    count(DISTINCT cnpj_ordem) FILTER (identificador_matriz_filial = '1') AS head_offices,
    count(DISTINCT uf) AS states, min(data_abertura) AS first_opening,
    first(uf ORDER BY cnpj_ordem NULLS LAST, uf) FILTER (identificador_matriz_filial = '1')
        AS head_uf
FROM gold GROUP BY cnpj_basico
