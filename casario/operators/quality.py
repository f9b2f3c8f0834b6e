"""Data quality log: counts of flagged rows and null key columns in the cleaned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.functions.numbers import total
from casario.operators.cleaning import DUPLICATE_COUNT_COLUMN
from casario.operators.joins import union_by_name
from casario.vocabulary import AMOUNT_INCONSISTENT, DATE_INVALID

FLAG_RULE = "flag"
NULL_RULE = "nulo"

# The flag columns of each cleaned table, mapped to the value that indicates a failure.
FLAGS = {
    "municipios": {},
    "projetos": {
        "flag_inconsistencia": True,
        "flag_inconsistencia_valor": AMOUNT_INCONSISTENT,
    },
    "beneficiarios": {
        "flag_cpf_invalido": True,
        "flag_faixa_renda_inconsistente": True,
    },
    "pagamentos": {"flag_data_invalida": DATE_INVALID},
}

# The columns of each table that should never be null.
KEY_COLUMNS = {
    "municipios": ("id_municipio", "nome_municipio", "uf"),
    "projetos": ("id_projeto", "id_municipio", "nome_projeto", "situacao"),
    "beneficiarios": ("id_beneficiario", "id_projeto", "cpf", "renda_mensal"),
    "pagamentos": ("id_pagamento", "id_projeto", "dt_pagamento", "status_pagamento"),
}


@dataclass(frozen=True)
class QualityCheck:
    """A data quality check, reported as one row of the quality log."""

    table: str
    rule: str
    field: str

    @property
    def failed(self) -> Column:
        """Whether a cleaned row fails this check."""
        if self.rule == FLAG_RULE:
            return F.col(self.field) == FLAGS[self.table][self.field]
        return F.isnull(self.field)


def get_flag_checks(table: str) -> list[QualityCheck]:
    """Return a check for each of the table's flag columns."""
    return [QualityCheck(table, FLAG_RULE, flag) for flag in FLAGS[table]]


def get_null_key_checks(table: str) -> list[QualityCheck]:
    """Return a null check for each of the table's key columns."""
    return [QualityCheck(table, NULL_RULE, key) for key in KEY_COLUMNS[table]]


def get_all_checks(table: str) -> list[QualityCheck]:
    """Return the table's flag checks followed by its null key checks."""
    return get_flag_checks(table) + get_null_key_checks(table)


def build_check_aggregates(
    checks: list[QualityCheck], columns: list[str]
) -> dict[QualityCheck, Column]:
    """Build one failure count per check, named after its field, for a table with `columns`.

    A missing key column reports zero nulls, a flag that cleaning skipped is omitted, and the early
    payment count is null when the table has no payment date column. Rows are weighted by
    `DUPLICATE_COUNT_COLUMN` when it is present.
    """
    counts = {}
    for check in checks:
        if check.field == "flag_data_invalida" and "dt_pagamento" not in columns:
            counts[check] = F.lit(None)
        elif check.field in columns and DUPLICATE_COUNT_COLUMN in columns:
            counts[check] = total(F.when(check.failed, F.col(DUPLICATE_COUNT_COLUMN)))
        elif check.field in columns:
            counts[check] = F.count_if(check.failed)
        elif check.rule == NULL_RULE:
            counts[check] = F.lit(0)
    return {
        check: count.cast("bigint").alias(check.field)
        for check, count in counts.items()
    }


def explode_check_counts(
    checks: list[QualityCheck], get_count: Callable[[QualityCheck], Column]
) -> Column:
    """Return a generator column that emits one (tabela, regra, campo, quantidade) row per check."""
    structs = (
        F.struct(
            F.lit(check.table).alias("tabela"),
            F.lit(check.rule).alias("regra"),
            F.lit(check.field).alias("campo"),
            get_count(check).cast("bigint").alias("quantidade"),
        )
        for check in checks
    )
    return F.inline(F.array(*structs))


def quality_log(
    cleaned_tables: dict[str, DataFrame],
    get_checks: Callable[[str], list[QualityCheck]] = get_all_checks,
) -> DataFrame:
    """Build the quality log with a single pass over each cleaned table."""
    logs = []
    for table, df in cleaned_tables.items():
        counts = build_check_aggregates(get_checks(table), df.columns)
        log_entries = explode_check_counts(
            list(counts), lambda check: F.col(check.field)
        )
        logs.append(df.agg(*counts.values()).select(log_entries))
    return union_by_name(logs)
