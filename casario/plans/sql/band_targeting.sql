SELECT
    programa, modalidade, faixa_declarada, faixa_calculada,
    count(*) AS beneficiarios,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY programa, modalidade) AS percentual
FROM registrations LEFT JOIN known_projects USING (id_projeto)
GROUP BY programa, modalidade, faixa_declarada, faixa_calculada
