SELECT
    programa,
    count(id_beneficiario) AS total_beneficiario,
    round(10000 * count(*) FILTER (sexo = 'F') / count(*)) / 100 AS percent_fem,
    round(10000 * count(*) FILTER (modalidade = 'Faixa 1') / count(*)) / 100 AS percent_benf,
    sum(renda_mensal)::DOUBLE / nullif(count(renda_mensal), 0) AS renda_media
FROM beneficiarios JOIN projetos USING (id_projeto)
GROUP BY programa
