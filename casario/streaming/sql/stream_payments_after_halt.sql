SELECT id_evento, id_revisao, id_projeto, situacao, revisado_em, ocorrido_em, valor_pago
FROM payment_events JOIN revisions USING (id_projeto)
WHERE status_pagamento = 'Pago'
    AND operacao <> 'D'
    AND situacao IN ('Paralisado', 'Cancelado')
    AND ocorrido_em BETWEEN revisado_em AND revisado_em + INTERVAL 720 HOURS
