WITH
by_day AS (
    SELECT *, unnest([DATE '2026-05-01', DATE '2026-11-01', DATE '2027-05-01']) AS data_base
    FROM projects
    WHERE situacao IN ('Em execução', 'Contratado')
),
by_funding AS (SELECT *, unnest([40, 50, 60]) AS limite_repasse FROM by_day),
scenarios AS (
    SELECT *, unnest([5000000, 10000000, 20000000])::BIGINT AS limite_valor FROM by_funding
),
signals AS (
    SELECT
        *,
        (dt_conclusao_prevista < data_base) IS TRUE AS late,
        coalesce(valor_total, 0) = 0
            OR valor_total >= limite_valor
            OR (
                (capped::DECIMAL(38, 2) * 10000)::HUGEINT
                    / (valor_total::DECIMAL(38, 2) * 100)::HUGEINT < limite_repasse
            ) IS TRUE AS money
    FROM scenarios
)
SELECT
    data_base, limite_repasse, limite_valor,
    ['Baixo', 'Médio', 'Alto'][1 + late::INTEGER + money::INTEGER] AS risco,
    count(*) AS projetos,
    coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS valor_total
FROM signals
GROUP BY ALL
