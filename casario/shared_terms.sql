-- Terms that the statements in the sql/ folders have in common, in DuckDB's dialect.
WITH
-- Every date text in the tables that is a real day written exactly yyyy-MM-dd.
real_days AS (
    SELECT written, TRY_CAST(written AS DATE) AS day
    FROM (
        SELECT unnest([dt_inicio, dt_conclusao_prevista, dt_conclusao_real]) AS written
        FROM projetos
        UNION
        SELECT unnest([dt_inicio, dt_conclusao_prevista, dt_conclusao_real]) FROM projetos_revisoes
        UNION SELECT dt_pagamento FROM pagamentos
        UNION SELECT dt_pagamento FROM pagamentos_eventos
        UNION SELECT dt_nascimento FROM beneficiarios
    )
    WHERE length(written) = 10 AND CAST(TRY_CAST(written AS DATE) AS VARCHAR) = written
),
-- Ids that are not null and whose rows are all identical, once each.
known_municipalities AS (
    SELECT * FROM (SELECT DISTINCT * FROM municipios WHERE id_municipio IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id_municipio) = 1
),
known_project_ids AS (
    SELECT id_projeto FROM (SELECT DISTINCT * FROM projetos WHERE id_projeto IS NOT NULL)
    GROUP BY id_projeto HAVING count(*) = 1
),
-- Project rows of the extract and of the change feed, with dates parsed and the cleaning results.
project_versions AS (
    SELECT
        v.* REPLACE (
            s.day AS dt_inicio, d.day AS dt_conclusao_prevista, e.day AS dt_conclusao_real
        ),
        e.day IS NOT NULL AND situacao IS DISTINCT FROM 'Concluído' AS flag_inconsistencia,
        if(valor_repassado > valor_total, 'Valor Inconsistente', 'Valor Consistente')
            AS flag_inconsistencia_valor,
        if(valor_repassado > valor_total, valor_total, valor_repassado) AS capped,
        coalesce(valor_total, 0) = 0
            OR coalesce(capped::DOUBLE / valor_total < 0.5, false)
            OR valor_total >= 10000000 AS money_at_stake
    FROM (SELECT * FROM projetos UNION ALL BY NAME SELECT DISTINCT * FROM projetos_revisoes) v
    LEFT JOIN real_days s ON s.written = v.dt_inicio
    LEFT JOIN real_days d ON d.written = v.dt_conclusao_prevista
    LEFT JOIN real_days e ON e.written = v.dt_conclusao_real
),
projects AS (SELECT * FROM project_versions WHERE id_revisao IS NULL),
known_projects AS (SELECT DISTINCT * FROM projects JOIN known_project_ids USING (id_projeto)),
revisions AS (SELECT * FROM project_versions WHERE id_revisao IS NOT NULL),
winning_revisions AS (
    SELECT * FROM revisions WHERE id_projeto IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_projeto ORDER BY revisado_em DESC, id_revisao DESC
    ) = 1
),
-- Payments and their events, with dates parsed.
payments AS (
    SELECT g.* REPLACE (day AS dt_pagamento)
    FROM pagamentos g LEFT JOIN real_days ON written = g.dt_pagamento
),
cleaned_payments AS (
    SELECT
        g.*,
        p.dt_inicio,
        if(g.dt_pagamento < p.dt_inicio, 'Data Inválida', 'Data Válida') AS flag_data_invalida
    FROM payments g LEFT JOIN projects p ON p.id_projeto = g.id_projeto
),
payment_events AS (
    SELECT DISTINCT e.* REPLACE (day AS dt_pagamento)
    FROM pagamentos_eventos e LEFT JOIN real_days ON written = e.dt_pagamento
),
current_payments AS (
    SELECT * FROM payments ANTI JOIN payment_events USING (id_pagamento)
    UNION ALL BY NAME
    SELECT * EXCLUDE (ocorrido_em, recebido_em) FROM payment_events e WHERE id_pagamento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_pagamento ORDER BY e.ocorrido_em DESC, id_evento DESC
    ) = 1
),
-- Beneficiary rows with everything that is derived from a single row.
registrations AS (
    SELECT
        b.*,
        NOT coalesce(regexp_full_match(
            cpf,
            '[\s\v\pZ\x{85}]*\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}[\s\v\pZ\x{85}]*'
        ), false) AS flag_cpf_invalido,
        CASE
            WHEN regexp_matches(lower(faixa_renda), 'faixa 1|at[ée] r\$ 2\.640') THEN 'Faixa 1'
            WHEN regexp_matches(lower(faixa_renda), 'faixa 2|2\.641|4\.400') THEN 'Faixa 2'
            WHEN regexp_matches(lower(faixa_renda), 'faixa 3|4\.401') THEN 'Faixa 3'
        END AS faixa_declarada,
        CASE
            WHEN renda_mensal <= 2640 THEN 'Faixa 1'
            WHEN renda_mensal <= 4400 THEN 'Faixa 2'
            WHEN renda_mensal > 4400 THEN 'Faixa 3'
        END AS faixa_calculada,
        (faixa_declarada = faixa_calculada) IS NOT TRUE AS flag_faixa_renda_inconsistente,
        regexp_replace(cpf, '[^0-9]', '', 'g') AS digits,
        if(length(digits) = 11 AND digits <> repeat(digits[1], 11), digits, NULL) AS pessoa,
        nullif(trim(regexp_replace(lower(nome), ' +', ' ', 'g'), ' '), '') AS name,
        nullif(day, DATE '1900-01-01') AS born
    FROM beneficiarios b LEFT JOIN real_days ON written = b.dt_nascimento
)
