WITH flags(campo, id_municipio, raised) AS (
    SELECT 'flag_inconsistencia', id_municipio, flag_inconsistencia FROM projects
    UNION ALL
    SELECT 'flag_inconsistencia_valor', id_municipio, valor_repassado > valor_total FROM projects
    UNION ALL
    SELECT 'flag_cpf_invalido', id_municipio, flag_cpf_invalido
    FROM registrations LEFT JOIN known_projects USING (id_projeto)
    UNION ALL
    SELECT 'flag_faixa_renda_inconsistente', id_municipio, flag_faixa_renda_inconsistente
    FROM registrations LEFT JOIN known_projects USING (id_projeto)
    UNION ALL
    SELECT 'flag_data_invalida', id_municipio, flag_data_invalida = 'Data Inválida'
    FROM cleaned_payments LEFT JOIN known_projects USING (id_projeto)
)
SELECT
    campo, uf,
    count(*) AS linhas,
    count(*) FILTER (raised) AS sinalizadas,
    100 * sinalizadas / linhas AS percentual
FROM flags LEFT JOIN known_municipalities USING (id_municipio)
GROUP BY campo, uf
