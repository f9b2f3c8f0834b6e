WITH
invested AS (
    SELECT uf, id_municipio, coalesce(sum(valor_total) FILTER (valor_total > 0), 0) AS amount
    FROM known_municipalities LEFT JOIN projetos USING (id_municipio)
    WHERE uf IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT uf, sum(a.amount - b.amount) FILTER (a.amount > b.amount) AS differences
    FROM invested a JOIN invested b USING (uf)
    GROUP BY uf
),
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS place,
        2 * sum(amount) OVER largest_first >= sum(amount) OVER (PARTITION BY uf) AS holds_half
    FROM invested
    WINDOW largest_first AS (PARTITION BY uf ORDER BY amount DESC, id_municipio)
)
SELECT
    uf,
    count(*) AS municipios,
    sum(amount)::DECIMAL(28, 2) AS valor_total,
    coalesce(differences, 0)::DOUBLE / nullif(count(*) * sum(amount), 0) AS gini,
    if(sum(amount) > 0, min(place) FILTER (holds_half), NULL) AS municipios_metade
FROM ranked JOIN pairs USING (uf)
GROUP BY uf, differences
