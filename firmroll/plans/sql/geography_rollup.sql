WITH areas AS (
    SELECT ['municipality', 'state', 'country'][1 + grouping(uf) + grouping(municipio)]
            AS geo_level,
        uf, municipio, count(*) AS establishments, count(DISTINCT cnpj_basico) AS companies,
        count(*) FILTER (situacao_cadastral = '02') AS active
    FROM usable GROUP BY ROLLUP (uf, municipio) HAVING count(*) > 0
)
SELECT area.geo_level, area.uf, area.municipio, nome, area.establishments, area.companies,
    area.active, area.active / area.establishments AS active_share,
    area.establishments / parent.establishments AS parent_share
FROM areas AS area
LEFT JOIN municipalities USING (municipio)
LEFT JOIN areas AS parent ON (area.geo_level = 'state' AND parent.geo_level = 'country')
    OR (area.geo_level = 'municipality' AND parent.geo_level = 'state' AND parent.uf = area.uf)
