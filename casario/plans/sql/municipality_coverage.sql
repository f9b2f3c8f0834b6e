WITH covered AS (
    SELECT
        m.id_municipio, uf, deficit_habitacional, populacao,
        count(p.id_municipio) AS projetos,
        coalesce(sum(p.unidades_entregues), 0)::BIGINT AS unidades_entregues,
        coalesce(sum(p.valor_total), 0)::DECIMAL(28, 2) AS valor_total
    FROM known_municipalities m LEFT JOIN projetos p ON p.id_municipio = m.id_municipio
    GROUP BY ALL
)
SELECT
    * EXCLUDE (populacao),
    100 * unidades_entregues / nullif(deficit_habitacional, 0) AS percentual_cobertura,
    valor_total::DOUBLE / nullif(populacao, 0) AS valor_por_habitante,
    if(deficit_habitacional IS NULL, NULL, greatest(deficit_habitacional - unidades_entregues, 0))
        AS deficit_restante,
    CASE WHEN uf IS NOT NULL AND deficit_restante IS NOT NULL
        THEN rank() OVER (PARTITION BY uf ORDER BY deficit_restante DESC NULLS LAST)
    END::INTEGER AS posicao
FROM covered
