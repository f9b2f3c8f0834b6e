WITH
courses AS (
    SELECT
        id_projeto,
        coalesce(list(valor_total ORDER BY place) FILTER (valor_total > 0), []) AS amounts,
        coalesce(
            list(dt_conclusao_prevista ORDER BY place)
                FILTER (dt_conclusao_prevista <> DATE '2099-12-31'),
            []
        ) AS deadlines,
        list(situacao ORDER BY place)[-1] AS status
    FROM (
        SELECT *, row_number() OVER (ORDER BY revisado_em NULLS FIRST, id_revisao) AS place
        FROM (FROM known_projects UNION ALL BY NAME FROM revisions WHERE operacao <> 'D')
    )
    ANTI JOIN (FROM winning_revisions WHERE operacao = 'D') USING (id_projeto)
    WHERE id_projeto IS NOT NULL
    GROUP BY id_projeto
)
SELECT
    id_projeto,
    len([n FOR n IN range(1, len(amounts)) IF amounts[n + 1] > amounts[n]]) AS aumentos,
    amounts[1] AS valor_inicial,
    amounts[-1] AS valor_atual,
    len([n FOR n IN range(1, len(deadlines)) IF deadlines[n + 1] > deadlines[n]]) AS prorrogacoes,
    deadlines[1] AS prazo_inicial,
    deadlines[-1] AS prazo_atual,
    (
        status IN ('Em execução', 'Contratado')
        AND prazo_inicial < DATE '2027-01-01'
        AND prazo_atual >= DATE '2027-01-01'
    ) IS TRUE AS atraso_encoberto
FROM courses
WHERE aumentos + prorrogacoes > 0
