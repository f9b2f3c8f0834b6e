WITH
deficits AS (SELECT uf, sum(deficit_habitacional) AS lacking FROM municipios GROUP BY uf),
deliveries AS (
    SELECT uf, sum(unidades_entregues) AS delivered
    FROM projetos JOIN municipios USING (id_municipio)
    GROUP BY uf
)
SELECT
    uf,
    coalesce(delivered, 0)::BIGINT AS unidades_entregues,
    coalesce(lacking, 0)::BIGINT AS deficit_habitacional,
    100 * unidades_entregues / nullif(deficit_habitacional, 0) AS percentual_cobertura
FROM deficits LEFT JOIN deliveries USING (uf)
WHERE uf IS NOT NULL
