SELECT
    nome_projeto, nome_municipio, uf, dt_conclusao_prevista,
    (DATE '2026-05-01' - dt_conclusao_prevista)::INTEGER AS dias_atraso,
    valor_total
FROM projects JOIN municipios USING (id_municipio)
WHERE situacao = 'Em execução' AND dias_atraso > 0
