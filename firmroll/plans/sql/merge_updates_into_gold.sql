SELECT *, NULL::BIGINT AS update_id
FROM gold ANTI JOIN latest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
UNION ALL BY NAME
SELECT * EXCLUDE (origin, file_name, line_no) FROM enriched SEMI JOIN latest USING (update_id)
