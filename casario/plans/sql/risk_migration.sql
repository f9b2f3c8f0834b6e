WITH
versions AS (
    SELECT *, DATE '2026-05-01' AS today FROM known_projects
    UNION ALL BY NAME
    SELECT *, DATE '2027-01-01' AS today FROM winning_revisions
    UNION ALL BY NAME
    SELECT *, DATE '2027-01-01' AS today FROM known_projects ANTI JOIN revisions USING (id_projeto)
),
rated AS (
    SELECT
        id_projeto, today,
        (dt_conclusao_prevista < today) IS TRUE AS late,
        CASE
            WHEN operacao = 'D' THEN 'Ausente'
            WHEN situacao IN ('Em execução', 'Contratado')
                THEN ['Baixo', 'Médio', 'Alto'][1 + late::INTEGER + money_at_stake::INTEGER]
            ELSE 'Inativo'
        END AS risco,
        if(operacao = 'D', 0, valor_total)::DECIMAL(28, 2) AS worth
    FROM versions
)
SELECT
    coalesce(earlier.risco, 'Ausente') AS risco_antes,
    later.risco AS risco_depois,
    count(*) AS projetos,
    sum(coalesce(later.worth, 0) - coalesce(earlier.worth, 0))::DECIMAL(28, 2) AS variacao_valor
FROM (SELECT * FROM rated WHERE today = DATE '2027-01-01') later
LEFT JOIN (SELECT * FROM rated WHERE today = DATE '2026-05-01') earlier USING (id_projeto)
GROUP BY ALL
