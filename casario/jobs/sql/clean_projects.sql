SELECT * EXCLUDE (id_revisao, operacao, revisado_em, recebido_em, capped, money_at_stake)
    REPLACE (capped AS valor_repassado)
FROM projects
