WITH paid AS (
    SELECT id_projeto, count(*) AS n, sum(valor_pago) AS amount
    FROM pagamentos
    WHERE status_pagamento = 'Pago'
    GROUP BY id_projeto
)
SELECT
    coalesce(p.id_projeto, g.id_projeto) AS id_projeto,
    coalesce(n, 0) AS pagamentos,
    coalesce(amount, 0)::DECIMAL(28, 2) AS valor_pago,
    valor_repassado,
    (valor_pago - valor_repassado)::DECIMAL(28, 2) AS diferenca,
    CASE
        WHEN p.id_projeto IS NULL THEN 'sem_projeto'
        WHEN valor_repassado IS NULL THEN 'sem_repasse'
        WHEN diferenca = 0 THEN 'confere'
        WHEN diferenca > 0 THEN 'pago_a_mais'
        ELSE 'pago_a_menos'
    END AS resultado
FROM known_projects p FULL JOIN paid g ON g.id_projeto = p.id_projeto
