SELECT
    programa,
    year(dt_inicio)::INTEGER AS ano,
    count(*) AS projetos,
    count(*) FILTER (completed) AS concluidos,
    count(*) FILTER (situacao = 'Cancelado') AS cancelados,
    count(*) FILTER (completed AND dt_conclusao_real <= dt_conclusao_prevista) AS no_prazo,
    avg(dt_conclusao_real - dt_conclusao_prevista) FILTER (completed) AS atraso_medio,
    median(dt_conclusao_real - dt_inicio) FILTER (completed) AS mediana_dias
FROM (SELECT *, situacao = 'Concluído' AS completed FROM projects WHERE dt_inicio IS NOT NULL)
GROUP BY ALL
