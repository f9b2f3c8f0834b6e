"""The cleaning rules. They flag and repair records, never drop one, and pass other columns on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.functions.dates import parse_strict_date
from casario.functions.income import parse_income_band, classify_income_band
from casario.functions.people import is_well_formed_cpf
from casario.operators.joins import skew_safe_join
from casario.schema import DATE_COLUMNS
from casario.vocabulary import (
    AMOUNT_CONSISTENT,
    AMOUNT_INCONSISTENT,
    COMPLETED,
    DATE_INVALID,
    DATE_MISSING,
    DATE_VALID,
)

# Columns without which a table cannot be cleaned. Rules on other columns are skipped if need be.
REQUIRED_COLUMNS = {
    "projetos": ("id_projeto", "situacao", "dt_inicio", "dt_conclusao_real"),
    "beneficiarios": ("cpf", "renda_mensal", "faixa_renda"),
    "pagamentos": ("id_projeto",),
}

AMOUNT_COLUMNS = ("valor_total", "valor_repassado")

DUPLICATE_COUNT_COLUMN = "_copies"


def parse_dates(table: DataFrame) -> DataFrame:
    """Turn the project and payment dates that are still text into dates, null where unreadable."""
    pending = [
        name for name, kind in table.dtypes if name in DATE_COLUMNS and kind == "string"
    ]
    return table.withColumns({name: parse_strict_date(F.col(name)) for name in pending})


def flag_status_conflict(projects: DataFrame) -> DataFrame:
    """Flag projects that have an actual end date but are not marked as completed."""
    unfinished = ~F.col("situacao").eqNullSafe(COMPLETED)
    return projects.withColumn(
        "flag_inconsistencia", unfinished & F.isnotnull("dt_conclusao_real")
    )


def flag_overfunded(projects: DataFrame) -> DataFrame:
    """Label projects by whether more was transferred than the contract is worth."""
    label = F.when(_is_overfunded(), AMOUNT_INCONSISTENT).otherwise(AMOUNT_CONSISTENT)
    return projects.withColumn("flag_inconsistencia_valor", label)


def cap_transfers(projects: DataFrame) -> DataFrame:
    """Lower transfers to the contract value. An unknown transfer stays unknown."""
    capped = F.when(_is_overfunded(), F.col("valor_total")).otherwise(
        F.col("valor_repassado")
    )
    return projects.withColumn("valor_repassado", capped)


def clean_projects(projects: DataFrame) -> DataFrame:
    """Apply all project rules. Those on amounts are skipped if an amount column is absent."""
    cleaned = flag_status_conflict(parse_dates(projects))
    if all(name in projects.columns for name in AMOUNT_COLUMNS):
        return cap_transfers(flag_overfunded(cleaned))
    return cleaned


def flag_invalid_cpf(beneficiaries: DataFrame) -> DataFrame:
    """Flag taxpayer numbers that are missing or malformed."""
    return beneficiaries.withColumn(
        "flag_cpf_invalido", ~is_well_formed_cpf(F.col("cpf"))
    )


def repair_income_band(beneficiaries: DataFrame) -> DataFrame:
    """Recompute the band from the income, keeping the declared label and flagging a mismatch.

    A band that is unknown on either side counts as a mismatch.
    """
    label = F.col("faixa_renda")
    computed = classify_income_band(F.col("renda_mensal"))
    mismatch = F.coalesce(parse_income_band(label) != computed, F.lit(True))
    return beneficiaries.withColumns(
        {
            "faixa_renda": computed,
            "flag_faixa_renda_inconsistente": mismatch,
            "faixa_renda_original": label,
        }
    )


def clean_beneficiaries(beneficiaries: DataFrame) -> DataFrame:
    """Apply all beneficiary rules."""
    return repair_income_band(flag_invalid_cpf(beneficiaries))


def payment_date_label(paid_on: Column, project_start: Column) -> Column:
    """Invalid only when the payment is known to precede the start."""
    return F.when(paid_on < project_start, DATE_INVALID).otherwise(DATE_VALID)


def flag_early_payments(payments: DataFrame, starts: DataFrame) -> DataFrame:
    """Join payments to `starts` (id_projeto, dt_inicio, ...) and flag those dated too early.

    A payment appears once per matching row, or once without a match. If the table has no date
    column at all, the flag says so.
    """
    if "dt_pagamento" in payments.columns:
        label = payment_date_label(F.col("dt_pagamento"), F.col("dt_inicio"))
    else:
        label = F.lit(DATE_MISSING)
    dated = parse_dates(payments.drop("dt_inicio"))
    return skew_safe_join(dated, starts, "id_projeto").withColumn(
        "flag_data_invalida", label
    )


def select_project_starts(projects: DataFrame) -> DataFrame:
    """The id and start date of every project row."""
    return parse_dates(projects.select("id_projeto", "dt_inicio"))


def count_project_starts(projects: DataFrame) -> DataFrame:
    """Each distinct row of `project_starts` once, with its number of `COPIES`.

    The copies of a project are joined as one row, since a left join cannot split its right side.
    """
    starts = select_project_starts(projects).groupBy("id_projeto", "dt_inicio")
    return starts.agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))


def clean_payments_weighted(payments: DataFrame, projects: DataFrame) -> DataFrame:
    """`clean_payments` for counting: a row stands for `COPIES` equal rows instead of repeating."""
    flagged = flag_early_payments(payments, count_project_starts(projects))
    return flagged.withColumn(
        DUPLICATE_COUNT_COLUMN, F.coalesce(DUPLICATE_COUNT_COLUMN, F.lit(1))
    )


def clean_payments_with_starts(payments: DataFrame, starts: DataFrame) -> DataFrame:
    """`clean_payments`, given the projects' `counted_starts`."""
    repeats = F.explode_outer(F.sequence(F.lit(1), DUPLICATE_COUNT_COLUMN))
    return (
        flag_early_payments(payments, starts)
        .withColumn(DUPLICATE_COUNT_COLUMN, repeats)
        .drop(DUPLICATE_COUNT_COLUMN)
    )


def clean_payments(payments: DataFrame, projects: DataFrame) -> DataFrame:
    """Apply all payment rules. Repeated project ids multiply their payments."""
    return clean_payments_with_starts(payments, count_project_starts(projects))


def clean_extract(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the four tables of an extract. Municipalities need no rule."""
    return {
        "municipios": raw["municipios"],
        "projetos": clean_projects(raw["projetos"]),
        "beneficiarios": clean_beneficiaries(raw["beneficiarios"]),
        "pagamentos": clean_payments(raw["pagamentos"], raw["projetos"]),
    }


def _is_overfunded() -> Column:
    return F.col("valor_repassado") > F.col("valor_total")
