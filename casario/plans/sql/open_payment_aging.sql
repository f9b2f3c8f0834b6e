SELECT
    programa, situacao,
    CASE
        WHEN waited < 0 THEN 'futuro'
        WHEN waited BETWEEN 0 AND 30 THEN '0-30'
        WHEN waited BETWEEN 31 AND 90 THEN '31-90'
        WHEN waited BETWEEN 91 AND 365 THEN '91-365'
        WHEN waited > 365 THEN '366+'
        ELSE 'sem_data'
    END AS idade,
    count(*) AS pagamentos,
    count(DISTINCT id_projeto) AS projetos,
    coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_pago
FROM (SELECT *, DATE '2026-05-01' - dt_pagamento AS waited FROM payments)
LEFT JOIN known_projects USING (id_projeto)
WHERE status_pagamento = 'Em aberto'
GROUP BY ALL
