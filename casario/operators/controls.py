"""Control totals that let downstream consumers verify that an output is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casario.functions.numbers import sum_money
from casario.operators.joins import union_by_name
from casario.schema import MONEY_TOTAL

# The column summed to produce each raw table's control total.
_CONTROL_SUM_COLUMNS = {
    "municipios": "deficit_habitacional",
    "projetos": "valor_total",
    "beneficiarios": "renda_mensal",
    "pagamentos": "valor_pago",
}


def control_totals(
    outputs: dict[str, DataFrame], sum_columns: dict[str, str | None], name_column: str
) -> DataFrame:
    """Return each output's name, row count and exact sum of its column in `sum_columns`, if any."""
    null_sum = F.lit(None).cast(MONEY_TOTAL)
    return union_by_name(
        outputs[name].select(
            F.lit(name).alias(name_column),
            F.count("*").alias("linhas"),
            (sum_money(column) if column else null_sum).alias("soma_controle"),
        )
        for name, column in sum_columns.items()
    )


def control_totals_by_disposition(df: DataFrame, table: str) -> DataFrame:
    """Return a raw table's row count and control sum per job-assigned disposition (`destino`)."""
    return df.groupBy(F.lit(table).alias("tabela"), "destino").agg(
        F.count("*").alias("linhas"),
        sum_money(_CONTROL_SUM_COLUMNS[table]).alias("soma_controle"),
    )
