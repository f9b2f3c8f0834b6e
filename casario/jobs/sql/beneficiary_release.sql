WITH
level_0 AS (
    SELECT *, count(*) OVER (PARTITION BY uf, id_municipio, programa, sexo, faixa_renda) AS size
    FROM (
        SELECT
            uf,
            m.id_municipio,
            programa,
            if(sexo IN ('F', 'M'), sexo, NULL) AS sexo,
            faixa_calculada AS faixa_renda
        FROM (SELECT DISTINCT * FROM registrations)
        LEFT JOIN known_projects p USING (id_projeto)
        LEFT JOIN known_municipalities m ON m.id_municipio = p.id_municipio
    )
),
level_1 AS (
    SELECT
        uf, programa, sexo, faixa_renda,
        count(*) OVER (PARTITION BY uf, programa, sexo, faixa_renda) AS size
    FROM level_0 WHERE level_0.size < 10
),
level_2 AS (
    SELECT
        programa, sexo, faixa_renda,
        count(*) OVER (PARTITION BY programa, sexo, faixa_renda) AS size
    FROM level_1 WHERE level_1.size < 10
)
SELECT DISTINCT * RENAME (size AS beneficiarios)
FROM (
    SELECT 0 AS nivel, * FROM level_0
    UNION ALL BY NAME SELECT 1 AS nivel, * FROM level_1
    UNION ALL BY NAME SELECT 2 AS nivel, * FROM level_2
    UNION ALL BY NAME SELECT 3 AS nivel, count(*) AS size FROM level_2 WHERE level_2.size < 10
)
WHERE size >= 10
