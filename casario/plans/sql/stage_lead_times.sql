WITH
reached AS (
    SELECT
        id_projeto, etapa,
        list_position(
            ['Terraplenagem', 'Alicerce', 'Alvenaria', 'Telhado', 'Instalações', 'Vistoria'], etapa
        ) AS step,
        min(dt_pagamento) AS day
    FROM payments
    WHERE status_pagamento = 'Pago' AND dt_pagamento IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.etapa,
    b.etapa AS etapa_seguinte,
    count(*) AS projetos,
    count(*) FILTER (b.day < a.day) AS fora_de_ordem,
    avg(b.day - a.day) AS media_dias,
    median(b.day - a.day) AS mediana_dias
FROM reached a JOIN reached b ON b.id_projeto = a.id_projeto AND b.step = a.step + 1
GROUP BY ALL
