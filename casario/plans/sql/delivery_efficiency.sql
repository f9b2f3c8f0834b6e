SELECT
    uf,
    count(*) FILTER (situacao = 'Concluído') AS total_projetos_concluidos,
    count(*) FILTER (situacao = 'Em execução') AS total_projetos_execucao,
    avg(dt_conclusao_real - dt_inicio) FILTER (situacao = 'Concluído') AS media_dias_execucao,
    100 * total_projetos_concluidos
        / nullif(total_projetos_concluidos + total_projetos_execucao, 0) AS taxa_conclusao
FROM projects JOIN municipios USING (id_municipio)
WHERE uf IS NOT NULL
GROUP BY uf
