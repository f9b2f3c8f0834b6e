WITH months AS (
    SELECT
        uf,
        date_trunc('month', dt_pagamento)::DATE AS mes,
        count(*) AS pagamentos,
        coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_pago
    FROM payments
    LEFT JOIN known_projects USING (id_projeto)
    LEFT JOIN known_municipalities USING (id_municipio)
    WHERE status_pagamento = 'Pago' AND dt_pagamento IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    sum(past.valor_pago)::DECIMAL(28, 2) AS acumulado,
    sum(if(datediff('month', past.mes, m.mes) < 12, past.valor_pago, 0))::DECIMAL(28, 2)
        AS ultimos_12_meses,
    (m.valor_pago - sum(if(datediff('month', past.mes, m.mes) = 1, past.valor_pago, 0)))
        ::DECIMAL(28, 2) AS variacao
FROM months m JOIN months past ON past.uf IS NOT DISTINCT FROM m.uf AND past.mes <= m.mes
GROUP BY m.uf, m.mes, m.pagamentos, m.valor_pago
