WITH names AS (SELECT born, name, count(*) AS n FROM registrations GROUP BY ALL)
SELECT
    born AS dt_nascimento,
    a.name AS nome_a,
    b.name AS nome_b,
    a.n AS registros_a,
    b.n AS registros_b
FROM names a JOIN names b USING (born)
WHERE a.name < b.name
    AND abs(length(a.name) - length(b.name)) <= 1
    -- Equal up to some position, and equal after skipping it in one of the names or in both.
    AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND (
            substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
            OR substr(a.name, i + 1) = substr(b.name, i + 2)
        )
        FOR i IN range(length(a.name) + 1)
    ])
