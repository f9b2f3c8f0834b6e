WITH
all_rows(tabela, id, parent, link, amount, whole) AS (
    SELECT 'municipios', id_municipio, NULL, NULL, deficit_habitacional::DECIMAL(28, 2), hash(m)
    FROM municipios m
    UNION ALL
    SELECT 'projetos', id_projeto, 'municipios', id_municipio, valor_total, hash(p) FROM projetos p
    UNION ALL
    SELECT 'beneficiarios', id_beneficiario, 'projetos', id_projeto, renda_mensal, hash(b)
    FROM beneficiarios b
    UNION ALL
    SELECT 'pagamentos', id_pagamento, 'projetos', id_projeto, valor_pago, hash(g) FROM pagamentos g
),
accepted_parents(tabela, id) AS (
    SELECT 'municipios', id_municipio FROM known_municipalities
    UNION ALL
    SELECT 'projetos', id_projeto FROM known_projects JOIN known_municipalities USING (id_municipio)
),
judged AS (
    SELECT
        tabela,
        amount,
        CASE
            WHEN id IS NULL THEN 'id_nulo'
            WHEN count(DISTINCT whole) OVER (PARTITION BY tabela, id) > 1 THEN 'id_conflitante'
            WHEN row_number() OVER (PARTITION BY tabela, id) > 1 THEN 'copia'
            WHEN parent IS NULL THEN 'aceita'
            WHEN link IS NULL THEN 'vinculo_nulo'
            WHEN NOT EXISTS (FROM all_rows p WHERE p.tabela = r.parent AND p.id = r.link)
                THEN 'orfa'
            WHEN NOT EXISTS (FROM accepted_parents p WHERE p.tabela = r.parent AND p.id = r.link)
                THEN 'pai_rejeitado'
            ELSE 'aceita'
        END AS destino
    FROM all_rows r
)
SELECT
    tabela, destino, count(*) AS linhas, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS soma_controle
FROM judged
GROUP BY ALL
