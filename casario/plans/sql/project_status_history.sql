WITH
counting AS (
    SELECT * FROM revisions WHERE id_projeto IS NOT NULL
    QUALIFY id_revisao = max(id_revisao) OVER (PARTITION BY id_projeto, revisado_em)
),
marked AS (
    SELECT
        *,
        (
            operacao <> 'D' AND lag(operacao) OVER timeline <> 'D'
            AND situacao IS NOT DISTINCT FROM lag(situacao) OVER timeline
        ) IS NOT TRUE AS starts_run
    FROM counting
    WINDOW timeline AS (PARTITION BY id_projeto ORDER BY revisado_em)
),
runs AS (
    SELECT
        id_projeto, run, situacao,
        operacao = 'D' AS deleted,
        min(revisado_em) AS valido_de,
        count(*) AS revisoes
    FROM (
        SELECT
            *,
            sum(starts_run::INTEGER) OVER (PARTITION BY id_projeto ORDER BY revisado_em) AS run
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    id_projeto, valido_de,
    lead(valido_de) OVER (PARTITION BY id_projeto ORDER BY run) AS valido_ate,
    situacao, revisoes
FROM runs
QUALIFY NOT deleted
