WITH
links(tabela) AS (VALUES ('projetos'), ('beneficiarios'), ('pagamentos')),
children(tabela, id) AS (
    SELECT 'projetos', id_municipio FROM projetos
    UNION ALL SELECT 'beneficiarios', id_projeto FROM beneficiarios
    UNION ALL SELECT 'pagamentos', id_projeto FROM pagamentos
),
parents(tabela, id) AS (
    SELECT 'projetos', id_municipio FROM municipios
    UNION ALL SELECT unnest(['beneficiarios', 'pagamentos']), id_projeto FROM projetos
),
matched AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.tabela = c.tabela AND p.id = c.id) AS matches
    FROM children c
)
SELECT
    l.tabela,
    count(matches) AS linhas,
    count(matches) FILTER (id IS NULL) AS chave_nula,
    count(id) FILTER (matches = 0) AS orfas,
    count(id) FILTER (matches > 1) AS ambiguas,
    count(DISTINCT id) FILTER (matches = 0) AS ids_orfaos,
    (
        SELECT count(DISTINCT id) FROM parents p ANTI JOIN children USING (tabela, id)
        WHERE p.tabela = l.tabela
    ) AS pais_sem_filhos
FROM links l LEFT JOIN matched m ON m.tabela = l.tabela
GROUP BY l.tabela
