SELECT * FROM (
    SELECT
        modalidade,
        coalesce(sum(p.valor_total), 0)::DECIMAL(28, 2) AS valor_total,
        coalesce(100 * sum(p.valor_total)::DOUBLE / nullif(sum(sum(p.valor_total)) OVER (), 0), 0)
            AS percentual
    FROM projetos p LEFT JOIN municipios USING (id_municipio)
    GROUP BY modalidade
)
WHERE modalidade IS NOT NULL
