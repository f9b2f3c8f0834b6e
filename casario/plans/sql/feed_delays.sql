WITH arrivals(tabela, number, happened, received) AS (
    SELECT 'projetos_revisoes', id_revisao, revisado_em, recebido_em FROM projetos_revisoes
    UNION ALL
    SELECT 'pagamentos_eventos', id_evento, ocorrido_em, recebido_em FROM pagamentos_eventos
)
SELECT
    tabela,
    date_trunc('month', make_timestamp(epoch_us(happened)))::DATE AS mes,
    count(DISTINCT number) AS mudancas,
    count(*) - count(DISTINCT number) AS reenvios,
    count(DISTINCT number) FILTER (received > happened + INTERVAL 1 HOUR) AS apos_uma_hora,
    count(DISTINCT number) FILTER (received > happened + INTERVAL 24 HOURS) AS apos_um_dia,
    count(DISTINCT number) FILTER (received > happened + INTERVAL 168 HOURS) AS apos_uma_semana,
    max(epoch_us(received) - epoch_us(happened)) / 3600000000 AS maior_atraso_horas
FROM arrivals
GROUP BY ALL
