WITH balances AS (
    SELECT
        id_projeto, id_evento, ocorrido_em, status_pagamento, valor_total,
        coalesce(valor_repassado, 0) + sum(if(status_pagamento = 'Pago', valor_pago, -valor_pago))
            OVER (PARTITION BY id_projeto ORDER BY ocorrido_em, id_evento) AS balance
    FROM payment_events JOIN known_projects USING (id_projeto)
    WHERE status_pagamento IN ('Pago', 'Devolvido') AND valor_pago IS NOT NULL
)
SELECT id_projeto, id_evento, ocorrido_em, balance::DECIMAL(28, 2) AS saldo, valor_total
FROM balances
WHERE status_pagamento = 'Pago' AND balance > valor_total
QUALIFY row_number() OVER (PARTITION BY id_projeto ORDER BY ocorrido_em, id_evento) = 1
