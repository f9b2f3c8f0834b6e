SELECT 'extrato' AS momento, * FROM ${payments_by_stage}
UNION ALL
SELECT 'atualizado', * FROM ${stream_payments_by_stage}
