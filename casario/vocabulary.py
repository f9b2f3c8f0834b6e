"""Categorical values in the programme's records. Comparisons are case- and accent-sensitive."""

from datetime import date

# Project status (situacao).
UNDER_REVIEW = "Em análise"
SIGNED = "Contratado"
IN_PROGRESS = "Em execução"
HALTED = "Paralisado"
COMPLETED = "Concluído"
CANCELLED = "Cancelado"
ACTIVE_STATUSES = (IN_PROGRESS, SIGNED)
STOPPED_STATUSES = (HALTED, CANCELLED)

# Payment status (status_pagamento).
PAID = "Pago"
OPEN = "Em aberto"
RETURNED = "Devolvido"

# Construction stages (etapa), in chronological order.
STAGES = (
    "Terraplenagem",
    "Alicerce",
    "Alvenaria",
    "Telhado",
    "Instalações",
    "Vistoria",
)

# Income bands of a person (faixa_renda) or targeted by a project (modalidade), lowest first.
INCOME_BAND_1 = "Faixa 1"
INCOME_BAND_2 = "Faixa 2"
INCOME_BAND_3 = "Faixa 3"

# Values of the two data quality flags added during cleaning.
AMOUNT_CONSISTENT = "Valor Consistente"
AMOUNT_INCONSISTENT = "Valor Inconsistente"
DATE_VALID = "Data Válida"
DATE_INVALID = "Data Inválida"
DATE_MISSING = "Data não informada"

# Risk levels (risco).
HIGH_RISK = "Alto"
MEDIUM_RISK = "Médio"
LOW_RISK = "Baixo"

# The change feed operation (operacao) that deletes a project.
DELETE_OPERATION = "D"

# Default as-of dates (`today`): the extract date, and the first day after the change feeds end.
EXTRACT_DATE = date(2026, 5, 1)
FEED_END_DATE = date(2027, 1, 1)
