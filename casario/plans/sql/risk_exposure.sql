WITH exposed AS (
    SELECT
        *,
        (dt_conclusao_prevista < DATE '2026-05-01') IS TRUE AS late,
        (SELECT count(*) FROM beneficiarios b WHERE b.id_projeto = p.id_projeto) AS families,
        (
            SELECT sum(valor_pago) FROM pagamentos g
            WHERE g.id_projeto = p.id_projeto AND status_pagamento = 'Em aberto'
        ) AS owed
    FROM known_projects p
    WHERE situacao IN ('Em execução', 'Contratado')
)
SELECT
    uf,
    ['Baixo', 'Médio', 'Alto'][1 + late::INTEGER + money_at_stake::INTEGER] AS risco,
    count(*) AS projetos,
    coalesce(sum(e.valor_total), 0)::DECIMAL(28, 2) AS valor_total,
    coalesce(sum(e.valor_total::DECIMAL(28, 2) - capped), 0)::DECIMAL(28, 2) AS valor_pendente,
    sum(families)::BIGINT AS beneficiarios,
    coalesce(sum(owed), 0)::DECIMAL(28, 2) AS valor_em_aberto
FROM exposed e LEFT JOIN known_municipalities USING (id_municipio)
GROUP BY ALL
