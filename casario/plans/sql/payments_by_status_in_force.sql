SELECT *, (situacao IN ('Paralisado', 'Cancelado')) IS TRUE AS indevido
FROM (
    SELECT
        id_evento, e.id_projeto, ocorrido_em, valor_pago, r.id_revisao,
        CASE WHEN r.id_revisao IS NULL THEN p.situacao WHEN r.operacao <> 'D' THEN r.situacao END
            AS situacao
    FROM payment_events e
    LEFT JOIN revisions r ON r.id_projeto = e.id_projeto AND r.revisado_em <= e.ocorrido_em
    LEFT JOIN known_projects p ON p.id_projeto = e.id_projeto
    WHERE status_pagamento = 'Pago'
    QUALIFY row_number() OVER (
        PARTITION BY id_evento ORDER BY r.revisado_em DESC, r.id_revisao DESC
    ) = 1
)
