WITH
all_rows(tabela, id, content) AS (
    SELECT 'municipios', id_municipio, to_json(t) FROM municipios t
    UNION ALL SELECT 'projetos', id_projeto, to_json(t) FROM projetos t
    UNION ALL SELECT 'beneficiarios', id_beneficiario, to_json(t) FROM beneficiarios t
    UNION ALL SELECT 'pagamentos', id_pagamento, to_json(t) FROM pagamentos t
),
repeated AS (
    SELECT * FROM all_rows WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY tabela, id) > 1
),
disputes AS (
    SELECT tabela, id, campo
    FROM (SELECT *, unnest(json_keys(content)) AS campo FROM repeated)
    GROUP BY ALL
    HAVING count(DISTINCT json_extract(content, campo)) > 1
)
SELECT
    tabela, id,
    count(*) AS linhas,
    count(DISTINCT content) AS versoes,
    ARRAY(SELECT campo FROM disputes d WHERE d.tabela = r.tabela AND d.id = r.id ORDER BY campo)
        AS campos_divergentes
FROM repeated r
GROUP BY tabela, id
