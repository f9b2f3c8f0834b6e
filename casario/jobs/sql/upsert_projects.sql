SELECT
    * EXCLUDE (id_revisao, operacao, revisado_em, recebido_em, capped, money_at_stake)
        REPLACE (capped AS valor_repassado),
    id_revisao
FROM (
    SELECT * FROM projects ANTI JOIN revisions USING (id_projeto)
    UNION ALL BY NAME
    SELECT * FROM winning_revisions WHERE operacao <> 'D'
)
