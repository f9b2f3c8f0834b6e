WITH
all_rows(tabela, content) AS (
    SELECT 'municipios', to_json(t) FROM municipios t
    UNION ALL SELECT 'projetos', to_json(t) FROM projetos t
    UNION ALL SELECT 'beneficiarios', to_json(t) FROM beneficiarios t
    UNION ALL SELECT 'pagamentos', to_json(t) FROM pagamentos t
),
frequencies AS (
    SELECT
        tabela, campo,
        json_extract_string(content, campo) AS cell,
        json_type(content, campo) = 'VARCHAR' AS is_text,
        count(*) AS n
    FROM (SELECT *, unnest(json_keys(content)) AS campo FROM all_rows)
    GROUP BY ALL
)
SELECT
    tabela, campo,
    sum(n)::BIGINT AS linhas,
    sum(if(cell IS NULL, n, 0))::BIGINT AS nulos,
    count(cell) AS distintos,
    max(if(cell IS NULL, 0, n)) AS maior_frequencia,
    (max(length(cell)) FILTER (is_text))::INTEGER AS maior_comprimento
FROM frequencies
GROUP BY ALL
