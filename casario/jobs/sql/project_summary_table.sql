WITH
people AS (
    SELECT
        id_projeto,
        count(*) AS registered,
        sum(renda_mensal)::DOUBLE / nullif(count(renda_mensal), 0) AS renda_media
    FROM beneficiarios
    GROUP BY id_projeto
),
paid AS (
    SELECT id_projeto, count(*) AS n, sum(valor_pago) AS amount, max(dt_pagamento) AS last_day
    FROM payments
    WHERE status_pagamento = 'Pago'
    GROUP BY id_projeto
)
SELECT
    id_projeto, nome_municipio, uf, programa, situacao, unidades_previstas, valor_total,
    coalesce(registered, 0) AS beneficiarios,
    renda_media,
    (coalesce(registered, 0) > unidades_previstas) IS TRUE AS excedente,
    coalesce(n, 0) AS pagamentos,
    coalesce(amount, 0)::DECIMAL(28, 2) AS valor_pago,
    last_day AS ultimo_pagamento
FROM known_projects
LEFT JOIN known_municipalities USING (id_municipio)
LEFT JOIN people USING (id_projeto)
LEFT JOIN paid USING (id_projeto)
