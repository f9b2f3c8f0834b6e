SELECT
    etapa,
    count(*) AS total_pagamentos_pago,
    sum(valor_pago)::DECIMAL(28, 2) AS soma_valores_pg,
    avg(valor_pago) AS ticket_med
FROM payments
WHERE status_pagamento = 'Pago'
GROUP BY etapa
