SELECT
    id_beneficiario, id_projeto, cpf, sexo, renda_mensal,
    faixa_calculada AS faixa_renda,
    nome, dt_nascimento, flag_cpf_invalido, flag_faixa_renda_inconsistente,
    r.faixa_renda AS faixa_renda_original
FROM registrations r
