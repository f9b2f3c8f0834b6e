WITH funding AS (
    SELECT
        *,
        -- Rounded in whole hundredths of a percent, where a half is exact.
        round(
            (valor_repassado::DECIMAL(38, 2) * 1000000)::HUGEINT
            / nullif((valor_total::DECIMAL(38, 2) * 100)::HUGEINT, 0)
        ) AS hundredths
    FROM projetos
    WHERE situacao <> 'Cancelado' AND situacao <> 'Em análise'
)
SELECT
    nome_projeto, nome_municipio, uf, valor_total, valor_repassado,
    (valor_total::DECIMAL(19, 2) - valor_repassado)::DECIMAL(19, 2) AS valor_pendente,
    hundredths / 100 AS valor_percentual
FROM funding JOIN municipios USING (id_municipio)
WHERE hundredths < 5000
