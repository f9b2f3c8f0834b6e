SELECT
    programa, sexo,
    len(incomes) AS beneficiarios,
    incomes[(len(incomes) + 9) // 10] AS p10,
    incomes[(len(incomes) + 1) // 2] AS p50,
    incomes[(9 * len(incomes) + 9) // 10] AS p90
FROM (
    SELECT programa, sexo, list(renda_mensal ORDER BY renda_mensal) AS incomes
    FROM beneficiarios JOIN known_projects USING (id_projeto)
    WHERE renda_mensal IS NOT NULL
    GROUP BY ALL
)
