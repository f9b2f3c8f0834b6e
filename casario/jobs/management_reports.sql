-- The five management reports in Spark SQL; a starting point for scripts of your own.
-- Shares are rounded as decimals, so that exact halves go away from zero.

-- Homes planned and delivered in each state.
SELECT
    uf,
    count(id_projeto) AS total_projetos,
    sum(unidades_previstas) AS total_unidades_previstas,
    sum(unidades_entregues) AS total_unidades_entregues,
    double(100 * round(try_divide(
        sum(unidades_entregues)::DECIMAL(21, 2), sum(unidades_previstas)::DECIMAL(21, 2)
    ), 4)) AS total_porcentagem
FROM projetos JOIN municipios USING (id_municipio)
GROUP BY uf
ORDER BY total_porcentagem DESC, uf;

-- Running projects that are past their due date.
WITH running AS (
    SELECT
        id_municipio,
        nome_projeto,
        valor_total,
        try_cast(dt_conclusao_prevista AS DATE) AS dt_conclusao_prevista
    FROM projetos
    WHERE situacao = 'Em execução' AND dt_conclusao_prevista RLIKE r'\A(?!0000)\d{4}-\d{2}-\d{2}\z'
)
SELECT
    nome_projeto,
    nome_municipio,
    uf,
    dt_conclusao_prevista,
    datediff(hoje, dt_conclusao_prevista) AS dias_atraso,
    valor_total
FROM running JOIN municipios USING (id_municipio)
WHERE dt_conclusao_prevista < hoje
ORDER BY dias_atraso DESC, nome_projeto;

-- Approved projects that have received less than half of their value.
WITH approved AS (
    SELECT *, double(100 * round(try_divide(valor_repassado, valor_total), 4)) AS valor_percentual
    FROM projetos
    WHERE situacao NOT IN ('Cancelado', 'Em análise')
)
SELECT
    nome_projeto,
    nome_municipio,
    uf,
    valor_total,
    valor_repassado,
    valor_total - valor_repassado AS valor_pendente,
    valor_percentual
FROM approved JOIN municipios USING (id_municipio)
WHERE valor_percentual < 50
ORDER BY valor_percentual DESC, nome_projeto;

-- The people that each programme serves. They are counted per project before the join.
WITH counted AS (
    SELECT
        id_projeto,
        count(*) AS linhas,
        count(id_beneficiario) AS identificados,
        count_if(sexo = 'F') AS mulheres,
        sum(renda_mensal) AS renda,
        count(renda_mensal) AS com_renda
    FROM beneficiarios
    GROUP BY id_projeto
)
SELECT
    programa,
    sum(identificados) AS total_beneficiario,
    double(100 * round(sum(mulheres)::DECIMAL(19) / sum(linhas), 4)) AS percent_fem,
    double(100 * round(sum(if(modalidade = 'Faixa 1', linhas, 0))::DECIMAL(19) / sum(linhas), 4))
        AS percent_benf,
    try_divide(double(sum(renda)), sum(com_renda)) AS renda_media
FROM counted JOIN projetos USING (id_projeto)
GROUP BY programa;

-- What was paid for each building stage.
CREATE OR REPLACE TEMPORARY VIEW vw_pagamentos_por_etapa AS
SELECT
    etapa,
    count(*) AS total_pagamentos_pago,
    sum(valor_pago) AS soma_valores_pg,
    try_divide(double(sum(valor_pago)), count(valor_pago)) AS ticket_med
FROM pagamentos
WHERE status_pagamento = 'Pago'
GROUP BY etapa;

SELECT * FROM vw_pagamentos_por_etapa;
