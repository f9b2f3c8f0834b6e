WITH
costs AS (
    SELECT
        id_projeto, modalidade, tipologia,
        year(dt_inicio)::INTEGER AS ano,
        (valor_total::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        (((2 * cents + unidades_previstas) // (2 * unidades_previstas))::DECIMAL(30, 0) * 0.01)
            ::DECIMAL(18, 2) AS custo_unitario
    FROM projects
    WHERE valor_total > 0 AND unidades_previstas > 0 AND dt_inicio IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (peers ORDER BY custo_unitario) AS place, count(*) OVER peers AS n
    FROM costs
    WINDOW peers AS (PARTITION BY modalidade, tipologia, ano)
),
fenced AS (
    SELECT
        * EXCLUDE (cents, place, n),
        max(if(place = ceil(n / 4), custo_unitario, NULL)) OVER peers AS q1,
        max(if(place = ceil(3 * n / 4), custo_unitario, NULL)) OVER peers AS q3
    FROM placed
    WINDOW peers AS (PARTITION BY modalidade, tipologia, ano)
)
SELECT
    *,
    CASE
        WHEN custo_unitario > q3 + 1.5 * (q3 - q1)::DECIMAL(30, 2) THEN 'acima'
        WHEN custo_unitario < q1 - 1.5 * (q3 - q1)::DECIMAL(30, 2) THEN 'abaixo'
    END AS lado
FROM fenced
WHERE lado IS NOT NULL
