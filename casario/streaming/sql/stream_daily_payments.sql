SELECT
    make_timestamp(epoch_us(ocorrido_em))::DATE AS dia,
    status_pagamento,
    count(*) AS eventos,
    coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_pago,
    count(*) FILTER (recebido_em > ocorrido_em + INTERVAL 24 HOURS) AS tardios
FROM payment_events
GROUP BY ALL
