SELECT
    pessoa,
    count(*) AS registros,
    count(DISTINCT id_projeto) AS projetos,
    min(id_projeto) AS primeiro_projeto,
    min(renda_mensal) AS renda_minima,
    max(renda_mensal) AS renda_maxima
FROM registrations
WHERE pessoa IS NOT NULL AND id_projeto IS NOT NULL
GROUP BY pessoa
HAVING count(DISTINCT id_projeto) > 1
