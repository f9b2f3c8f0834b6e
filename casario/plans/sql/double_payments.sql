SELECT
    id_pagamento, id_projeto, etapa, valor_pago, dt_pagamento,
    lag(id_pagamento) OVER alike AS id_anterior,
    (dt_pagamento - lag(dt_pagamento) OVER alike)::INTEGER AS dias
FROM (SELECT DISTINCT * FROM payments WHERE COLUMNS(*) IS NOT NULL)
WHERE status_pagamento = 'Pago' AND valor_pago > 0
WINDOW alike AS (PARTITION BY id_projeto, etapa, valor_pago ORDER BY dt_pagamento, id_pagamento)
QUALIFY id_anterior <> id_pagamento AND dias <= 7
