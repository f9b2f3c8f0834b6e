SELECT
    id_projeto, nome_projeto, nome_municipio, uf, programa, modalidade, situacao, valor_total,
    capped AS valor_repassado,
    100 * capped::DOUBLE / nullif(valor_total, 0) AS percentual_repasse,
    dt_conclusao_prevista,
    (dt_conclusao_prevista < DATE '2026-05-01') IS TRUE AS atrasado,
    ['Baixo', 'Médio', 'Alto'][1 + atrasado::INTEGER + money_at_stake::INTEGER] AS risco
FROM projects LEFT JOIN municipios USING (id_municipio)
WHERE situacao IN ('Em execução', 'Contratado')
