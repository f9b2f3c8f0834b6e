WITH
cells(tabela, campo, written) AS (
    SELECT 'projetos', 'dt_inicio', dt_inicio FROM projetos
    UNION ALL SELECT 'projetos', 'dt_conclusao_prevista', dt_conclusao_prevista FROM projetos
    UNION ALL SELECT 'projetos', 'dt_conclusao_real', dt_conclusao_real FROM projetos
    UNION ALL SELECT 'beneficiarios', 'dt_nascimento', dt_nascimento FROM beneficiarios
    UNION ALL SELECT 'pagamentos', 'dt_pagamento', dt_pagamento FROM pagamentos
),
faults AS (
    SELECT *, count(*) AS n FROM cells ANTI JOIN real_days USING (written)
    WHERE written IS NOT NULL
    GROUP BY tabela, campo, written
)
SELECT
    tabela, campo,
    CASE
        WHEN regexp_full_match(written, ' *') THEN 'vazia'
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN 'dia_inexistente'
        WHEN regexp_matches(written, '\d') THEN 'outro_formato'
        ELSE 'texto'
    END AS motivo,
    sum(n)::BIGINT AS linhas,
    first(written ORDER BY n DESC, written) AS exemplo
FROM faults
GROUP BY ALL
