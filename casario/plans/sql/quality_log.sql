WITH counts AS (
    SELECT 'municipios' AS tabela, * FROM (
        SELECT count(*) - count(COLUMNS(['id_municipio', 'nome_municipio', 'uf'])) FROM municipios
    ) UNPIVOT (quantidade FOR campo IN (COLUMNS(*)))
    UNION ALL
    SELECT 'projetos', * FROM (
        SELECT
            count(*) FILTER (flag_inconsistencia) AS flag_inconsistencia,
            count(*) FILTER (valor_repassado > valor_total) AS flag_inconsistencia_valor,
            count(*) - count(COLUMNS(['id_projeto', 'id_municipio', 'nome_projeto', 'situacao']))
        FROM projects
    ) UNPIVOT (quantidade FOR campo IN (COLUMNS(*)))
    UNION ALL
    SELECT 'beneficiarios', * FROM (
        SELECT
            count(*) FILTER (flag_cpf_invalido) AS flag_cpf_invalido,
            count(*) FILTER (flag_faixa_renda_inconsistente) AS flag_faixa_renda_inconsistente,
            count(*) - count(COLUMNS(['id_beneficiario', 'id_projeto', 'cpf', 'renda_mensal']))
        FROM registrations
    ) UNPIVOT (quantidade FOR campo IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pagamentos', * FROM (
        SELECT
            count(*) FILTER (dt_pagamento < dt_inicio) AS flag_data_invalida,
            count(*)
                - count(COLUMNS(['id_pagamento', 'id_projeto', 'dt_pagamento', 'status_pagamento']))
        FROM cleaned_payments
    ) UNPIVOT (quantidade FOR campo IN (COLUMNS(*)))
)
SELECT tabela, if(campo LIKE 'flag%', 'flag', 'nulo') AS regra, campo, quantidade FROM counts
