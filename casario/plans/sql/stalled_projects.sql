WITH last_paid AS (
    SELECT id_projeto, max(dt_pagamento) AS ultimo_pagamento
    FROM payments
    WHERE status_pagamento = 'Pago' AND dt_pagamento <= DATE '2026-05-01'
    GROUP BY id_projeto
)
SELECT
    id_projeto, nome_projeto, valor_total, ultimo_pagamento,
    (DATE '2026-05-01' - coalesce(ultimo_pagamento, dt_inicio))::INTEGER AS dias_parado
FROM known_projects LEFT JOIN last_paid USING (id_projeto)
WHERE situacao = 'Em execução' AND dias_parado > 180
