WITH
amounts AS (
    SELECT id_pagamento, sum(valor_pago)::DECIMAL(28, 2) AS valor_pago
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND id_pagamento IS NOT NULL AND valor_pago > 0
    GROUP BY id_pagamento
),
lined_up AS (
    SELECT *, (sum(valor_pago) OVER (ORDER BY id_pagamento))::DECIMAL(28, 2) AS acumulado
    FROM amounts
),
points AS (
    SELECT unnest(generate_series(25000000, floor(sum(valor_pago))::BIGINT, 50000000)) AS point
    FROM amounts
)
SELECT id_pagamento, valor_pago, acumulado, count(*) AS pontos
FROM lined_up JOIN points ON point > acumulado - valor_pago AND point <= acumulado
GROUP BY ALL
