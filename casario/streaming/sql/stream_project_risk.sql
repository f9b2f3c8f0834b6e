SELECT
    id_projeto, id_revisao, situacao,
    100 * capped::DOUBLE / nullif(valor_total, 0) AS percentual_repasse,
    (dt_conclusao_prevista < DATE '2027-01-01') IS TRUE AS atrasado,
    ['Baixo', 'Médio', 'Alto'][1 + atrasado::INTEGER + money_at_stake::INTEGER] AS risco
FROM (
    SELECT * FROM known_projects ANTI JOIN revisions USING (id_projeto)
    UNION ALL BY NAME
    SELECT * FROM winning_revisions WHERE operacao <> 'D'
)
WHERE situacao IN ('Em execução', 'Contratado')
