WITH
openings AS (
    SELECT id_pagamento, id_projeto, valor_pago, ocorrido_em AS aberto_em
    FROM payment_events
    WHERE status_pagamento = 'Em aberto' AND id_pagamento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pagamento ORDER BY ocorrido_em, id_evento) = 1
),
settled AS (
    SELECT
        *,
        (
            SELECT min(ocorrido_em) FROM payment_events e
            WHERE e.id_pagamento = o.id_pagamento
                AND e.status_pagamento IN ('Pago', 'Devolvido')
                AND e.ocorrido_em >= o.aberto_em
        ) AS liquidado_em
    FROM openings o
)
SELECT * FROM settled
WHERE aberto_em + INTERVAL 720 HOURS < (SELECT max(ocorrido_em) FROM payment_events)
    AND (liquidado_em IS NULL OR liquidado_em > aberto_em + INTERVAL 720 HOURS)
