SELECT
    id_projeto,
    count(*) AS linhas,
    count(*) FILTER (flag_cpf_invalido) AS cpf_invalido,
    count(*) FILTER (flag_faixa_renda_inconsistente) AS faixa_inconsistente,
    count(*) FILTER (
        id_beneficiario IS NULL OR id_projeto IS NULL OR cpf IS NULL OR renda_mensal IS NULL
    ) AS chave_nula
FROM registrations
GROUP BY id_projeto
