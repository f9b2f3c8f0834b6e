SELECT nome_municipio, uf, coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS valor_total
FROM projetos JOIN municipios USING (id_municipio)
WHERE nome_municipio IS NOT NULL AND uf IS NOT NULL
GROUP BY nome_municipio, uf
ORDER BY 3 DESC, nome_municipio, uf
LIMIT 10
