WITH
arrivals AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(recebido_em)))::DATE AS arrived
    FROM revisions
),
editions AS (SELECT list(DISTINCT arrived) AS months FROM arrivals),
winners AS (
    SELECT * FROM (SELECT *, unnest((SELECT months FROM editions)) AS mes FROM arrivals)
    WHERE arrived <= mes AND id_projeto IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY mes, id_projeto ORDER BY revisado_em DESC, id_revisao DESC
    ) = 1
),
published AS (
    SELECT mes, id_municipio, unidades_entregues FROM winners WHERE operacao <> 'D'
    UNION ALL
    SELECT mes, id_municipio, unidades_entregues
    FROM (SELECT *, unnest((SELECT months FROM editions)) AS mes FROM projetos)
    ANTI JOIN winners USING (mes, id_projeto)
),
deliveries AS (
    SELECT mes, uf, sum(unidades_entregues) AS delivered
    FROM published JOIN municipios USING (id_municipio)
    GROUP BY ALL
),
deficits AS (
    SELECT unnest((SELECT months FROM editions)) AS mes, uf, deficit_habitacional
    FROM ${deficit_coverage}
)
SELECT
    mes, uf,
    coalesce(delivered, 0)::BIGINT AS unidades_entregues,
    deficit_habitacional,
    100 * unidades_entregues / nullif(deficit_habitacional, 0) AS percentual_cobertura
FROM deficits LEFT JOIN deliveries USING (mes, uf)
