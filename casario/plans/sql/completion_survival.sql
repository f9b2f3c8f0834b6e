WITH
durations AS (
    SELECT
        programa,
        situacao = 'Concluído' AS completed,
        (if(completed, dt_conclusao_real, DATE '2026-05-01') - dt_inicio)::INTEGER AS dias
    FROM projects
    WHERE situacao IN ('Concluído', 'Em execução') AND dias >= 0
),
steps AS (
    SELECT
        programa, dias,
        (
            SELECT count(*) FROM durations other
            WHERE other.programa IS NOT DISTINCT FROM d.programa AND other.dias >= d.dias
        ) AS em_risco,
        count(*) AS concluidos
    FROM durations d
    WHERE completed
    GROUP BY programa, dias
)
SELECT
    *,
    list_product(list(1 - concluidos / em_risco) OVER (PARTITION BY programa ORDER BY dias))
        AS fracao_inacabada
FROM steps
