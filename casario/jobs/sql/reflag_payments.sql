WITH
old_starts AS (SELECT id_projeto, min(dt_inicio) AS old_start FROM projects GROUP BY id_projeto),
starts AS (
    SELECT
        id_pagamento, id_projeto, dt_pagamento,
        old_start AS dt_inicio_anterior,
        CASE WHEN operacao IS NULL THEN old_start WHEN operacao <> 'D' THEN dt_inicio END
            AS dt_inicio
    FROM payments
    LEFT JOIN old_starts USING (id_projeto)
    LEFT JOIN winning_revisions USING (id_projeto)
)
SELECT
    *,
    if(dt_pagamento < dt_inicio_anterior, 'Data Inválida', 'Data Válida') AS flag_anterior,
    if(dt_pagamento < dt_inicio, 'Data Inválida', 'Data Válida') AS flag_data_invalida
FROM starts
WHERE flag_anterior <> flag_data_invalida
