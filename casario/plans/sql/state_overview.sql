SELECT
    uf,
    count(id_projeto) AS total_projetos,
    sum(unidades_previstas)::BIGINT AS total_unidades_previstas,
    sum(unidades_entregues)::BIGINT AS total_unidades_entregues,
    -- Rounded in whole hundredths of a percent, where a half is exact.
    round(10000 * sum(unidades_entregues) / nullif(sum(unidades_previstas), 0)) / 100
        AS total_porcentagem
FROM projetos JOIN municipios USING (id_municipio)
GROUP BY uf
