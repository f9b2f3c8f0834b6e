SELECT
    'Percentual do valor total concentrado nos 10 municípios com maior investimento' AS descricao,
    coalesce(
        100 * (SELECT sum(valor_total) FROM ${top_municipalities})::DOUBLE
            / nullif(sum(valor_total), 0),
        0
    ) AS valor
FROM projetos LEFT JOIN municipios USING (id_municipio)
