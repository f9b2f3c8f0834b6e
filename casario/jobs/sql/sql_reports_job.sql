SELECT relatorio, linhas, coalesce(amount, 0)::DECIMAL(28, 2) AS soma_controle
FROM (
    SELECT 'state_overview', count(*), sum(total_unidades_entregues)::DECIMAL(38, 2)
    FROM ${state_overview}
    UNION ALL
    SELECT 'overdue_projects', count(*), sum(dias_atraso) FROM ${overdue_projects}
    UNION ALL
    SELECT 'underfunded_projects', count(*), sum(valor_pendente) FROM ${underfunded_projects}
    UNION ALL
    SELECT 'beneficiary_profile', count(*), sum(total_beneficiario) FROM ${beneficiary_profile}
    UNION ALL
    SELECT 'payments_by_stage', count(*), sum(soma_valores_pg) FROM ${payments_by_stage}
) totals(relatorio, linhas, amount)
