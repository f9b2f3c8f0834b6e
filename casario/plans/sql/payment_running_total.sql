SELECT
    id_projeto, id_pagamento, dt_pagamento, valor_pago,
    (sum(valor_pago) OVER (PARTITION BY id_projeto ORDER BY dt_pagamento, id_pagamento NULLS LAST))
        ::DECIMAL(28, 2) AS acumulado,
    (acumulado > valor_total) IS TRUE AS excede_contrato
FROM payments JOIN known_projects USING (id_projeto)
WHERE status_pagamento = 'Pago' AND dt_pagamento IS NOT NULL AND valor_pago IS NOT NULL
