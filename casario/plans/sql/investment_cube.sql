SELECT
    grouping(uf, programa, modalidade)::INTEGER AS nivel,
    uf, programa, modalidade,
    count(*) AS projetos,
    count(DISTINCT id_municipio) AS municipios,
    coalesce(sum(unidades_entregues), 0)::BIGINT AS unidades_entregues,
    coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS valor_total,
    coalesce(sum(capped), 0)::DECIMAL(28, 2) AS valor_repassado
FROM projects LEFT JOIN known_municipalities USING (id_municipio)
GROUP BY CUBE (uf, programa, modalidade)
HAVING count(*) > 0
