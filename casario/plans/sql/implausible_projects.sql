SELECT id_projeto, id_municipio, nome_projeto, problema
FROM (
    SELECT *, 'fim_antes_do_inicio' AS problema FROM projects WHERE dt_conclusao_real < dt_inicio
    UNION ALL
    SELECT *, 'prazo_improvavel' FROM projects
    WHERE dt_conclusao_prevista - dt_inicio NOT BETWEEN 0 AND 3650
    UNION ALL
    SELECT *, 'concluido_sem_data' FROM projects
    WHERE situacao = 'Concluído' AND dt_conclusao_real IS NULL
    UNION ALL
    SELECT *, 'concluido_sem_entregas' FROM projects
    WHERE situacao = 'Concluído' AND unidades_entregues = 0
    UNION ALL
    SELECT *, 'entregas_acima_do_previsto' FROM projects
    WHERE unidades_entregues > unidades_previstas
    UNION ALL SELECT *, 'sem_unidades' FROM projects WHERE unidades_previstas <= 0
    UNION ALL SELECT *, 'sem_valor' FROM projects WHERE valor_total <= 0
)
