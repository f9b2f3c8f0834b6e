"""Payment analytics: reconciliation, disbursement, stage lead times and audit checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.dates import to_month_index
from casario.functions.numbers import clamp, sum_money, zero_if_null, safe_divide, total
from casario.operators.cleaning import parse_dates
from casario.operators.columns import with_column_drop_nulls
from casario.operators.joins import skew_safe_join
from casario.operators.keys import known_projects, get_projects_with_state
from casario.operators.sequences import OrderedGroups
from casario.schema import MONEY, MONEY_TOTAL
from casario.sources.tables import read_table, read_tables
from casario.vocabulary import EXTRACT_DATE, OPEN, PAID, STAGES

DOUBLE_PAYMENT_WINDOW_DAYS = 7
AUDIT_SAMPLING_INTERVAL = 50_000_000

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_paid_instalments(payments: DataFrame) -> DataFrame:
    """Return the paid instalments, with the payment date parsed."""
    return parse_dates(payments.where(F.col("status_pagamento") == PAID))


def filter_dated_instalments(payments: DataFrame) -> DataFrame:
    """Return the paid instalments that have a valid payment date."""
    return with_column_drop_nulls(
        filter_paid_instalments(payments), "dt_pagamento", F.col("dt_pagamento")
    )


def reconcile_payments(projects: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each project's paid total with its recorded transfers and classify the result."""
    paid_totals = (
        filter_paid_instalments(payments)
        .groupBy("id_projeto")
        .agg(
            F.count("*").alias("pagamentos"),
            sum_money("valor_pago").alias("valor_pago"),
        )
    )
    transfers = known_projects(projects, "valor_repassado").withColumn(
        "conhecido", F.lit(True)
    )
    difference = (zero_if_null("valor_pago") - F.col("valor_repassado")).cast(
        MONEY_TOTAL
    )
    return transfers.join(paid_totals, "id_projeto", "full").select(
        "id_projeto",
        zero_if_null("pagamentos").alias("pagamentos"),
        zero_if_null("valor_pago").alias("valor_pago"),
        "valor_repassado",
        difference.alias("diferenca"),
        F.when(F.isnull("conhecido"), "sem_projeto")
        .when(F.isnull("valor_repassado"), "sem_repasse")
        .when(difference > 0, "pago_a_mais")
        .when(difference < 0, "pago_a_menos")
        .otherwise("confere")
        .alias("resultado"),
    )


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each project's recorded transfers match the sum of its paid instalments."""
    return reconcile_payments(*read_tables(spark, data_dir, "projetos", "pagamentos"))


def compute_monthly_totals(
    payments: DataFrame, projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count and sum the paid instalments with a valid date, per state and month."""
    return (
        filter_dated_instalments(payments)
        .groupBy("id_projeto", F.trunc("dt_pagamento", "month").alias("mes"))
        .agg(F.count("*").alias("pagamentos"), F.sum("valor_pago").alias("valor_pago"))
        .join(get_projects_with_state(projects, municipalities), "id_projeto", "left")
        .groupBy("uf", "mes")
        .agg(
            F.sum("pagamentos").alias("pagamentos"),
            sum_money("valor_pago").alias("valor_pago"),
        )
    )


def monthly_disbursement(
    payments: DataFrame, projects: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return monthly totals with a running total, rolling 12-month sum and month-over-month change."""
    # Range frames span calendar months, so a month without payments counts as zero and is not skipped.
    month_window = Window.partitionBy("uf").orderBy(to_month_index(F.col("mes")))

    def sum_paid_between(start: int, end: int) -> Column:
        return zero_if_null(
            F.sum("valor_pago").over(month_window.rangeBetween(start, end))
        )

    return compute_monthly_totals(payments, projects, municipalities).withColumns(
        {
            "acumulado": sum_paid_between(Window.unboundedPreceding, 0).cast(
                MONEY_TOTAL
            ),
            "ultimos_12_meses": sum_paid_between(-11, 0).cast(MONEY_TOTAL),
            "variacao": (F.col("valor_pago") - sum_paid_between(-1, -1)).cast(
                MONEY_TOTAL
            ),
        }
    )


def run_monthly_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly disbursements per state."""
    tables = read_tables(spark, data_dir, "pagamentos", "projetos", "municipios")
    return monthly_disbursement(*tables)


def compute_payment_running_total(
    payments: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return each paid instalment of a known project with the project's inclusive running total.

    Instalments are ordered by date and then id, with null ids last. Tied rows share the same total.
    """
    paid = (
        filter_dated_instalments(payments)
        .where(F.isnotnull("id_projeto") & F.isnotnull("valor_pago"))
        .withColumn("sem_id", F.isnull("id_pagamento"))
    )
    by_project = OrderedGroups(
        paid, ["id_projeto"], ["dt_pagamento", "sem_id", "id_pagamento"]
    )
    totals = by_project.running_total(paid, F.col("valor_pago"), "acumulado")
    exceeds_contract = F.coalesce(
        F.col("acumulado") > F.col("valor_total"), F.lit(False)
    )
    return skew_safe_join(
        totals, known_projects(projects, "valor_total"), "id_projeto", "inner"
    ).select(
        "id_projeto",
        "id_pagamento",
        "dt_pagamento",
        "valor_pago",
        F.col("acumulado").cast(MONEY_TOTAL),
        exceeds_contract.alias("excede_contrato"),
    )


def run_payment_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show at which instalment a project's cumulative payments exceed its contract value."""
    return compute_payment_running_total(
        *read_tables(spark, data_dir, "pagamentos", "projetos")
    )


def compute_stage_lead_times(payments: DataFrame) -> DataFrame:
    """Summarize the days between consecutive construction stages, each dated by its first payment."""

    def first_payment_date(stage: str) -> Column:
        return F.min(F.when(F.col("etapa") == stage, F.col("dt_pagamento")))

    transitions = (
        F.struct(
            F.lit(stage).alias("etapa"),
            F.lit(next_stage).alias("etapa_seguinte"),
            F.datediff(first_payment_date(next_stage), first_payment_date(stage)).alias(
                "dias"
            ),
        )
        for stage, next_stage in zip(STAGES, STAGES[1:])
    )
    # Compute the median from a histogram of whole days, whose size is bounded by the date range.
    histogram = (
        filter_paid_instalments(payments)
        .where(F.isnotnull("id_projeto"))
        .groupBy("id_projeto")
        .agg(F.array(*transitions).alias("passos"))
        .select(F.inline("passos"))
        .dropna(subset="dias")
        .groupBy("etapa", "etapa_seguinte", "dias")
        .count()
    )
    days = F.col("dias")
    project_count = F.col("count")
    return histogram.groupBy("etapa", "etapa_seguinte").agg(
        F.sum(project_count).alias("projetos"),
        total(F.when(days < 0, project_count)).alias("fora_de_ordem"),
        safe_divide(F.sum(days * project_count), F.sum(project_count)).alias(
            "media_dias"
        ),
        F.percentile(days, 0.5, project_count).alias("mediana_dias"),
    )


def run_stage_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each construction stage takes, and how often stages are paid out of order."""
    return compute_stage_lead_times(read_table(spark, data_dir, "pagamentos"))


def find_double_payments(
    payments: DataFrame, within_days: int = DOUBLE_PAYMENT_WINDOW_DAYS
) -> DataFrame:
    """Find instalments paid within `within_days` of another with the same project, stage and amount.

    Each is compared only with the previous instalment. Exact duplicate rows are not double payments.
    """
    match_keys = ["id_projeto", "etapa", "valor_pago"]
    order_by = ["dt_pagamento", "id_pagamento"]
    paid = (
        filter_dated_instalments(payments)
        .where("valor_pago > 0")
        .select(*match_keys, *order_by)
        .dropna()
    )
    return (
        OrderedGroups(paid, match_keys, order_by)
        .previous(paid.distinct(), F.struct(*order_by), "anterior")
        .select(
            "id_pagamento",
            *match_keys,
            "dt_pagamento",
            F.col("anterior.id_pagamento").alias("id_anterior"),
            F.datediff("dt_pagamento", "anterior.dt_pagamento").alias("dias"),
        )
        .where(
            (F.col("id_anterior") != F.col("id_pagamento"))
            & (F.col("dias") <= within_days)
        )
    )


def run_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instalments that appear to have been paid twice within a week."""
    return find_double_payments(read_table(spark, data_dir, "pagamentos"))


def compute_open_payment_aging(
    payments: DataFrame, projects: DataFrame, today: date
) -> DataFrame:
    """Aggregate open instalments by programme, project status and age bucket (days since request)."""
    days = F.col("dias")
    age_bucket = (
        F.when(days.isNull(), "sem_data")
        .when(days < 0, "futuro")
        .when(days <= 30, "0-30")
        .when(days <= 90, "31-90")
        .when(days <= 365, "91-365")
        .otherwise("366+")
    )
    return (
        parse_dates(payments.where(F.col("status_pagamento") == OPEN))
        .withColumn("dias", F.datediff(F.lit(today), "dt_pagamento"))
        .groupBy("id_projeto", age_bucket.alias("idade"))
        .agg(F.count("*").alias("pagamentos"), F.sum("valor_pago").alias("valor_pago"))
        .join(known_projects(projects, "programa", "situacao"), "id_projeto", "left")
        .groupBy("programa", "situacao", "idade")
        .agg(
            F.sum("pagamentos").alias("pagamentos"),
            F.count("id_projeto").alias("projetos"),
            sum_money("valor_pago").alias("valor_pago"),
        )
    )


def run_open_payment_aging(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report how long open instalments have been outstanding."""
    return compute_open_payment_aging(
        *read_tables(spark, data_dir, "pagamentos", "projetos"), today
    )


def approx_payment_quantiles(payments: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the paid amounts per stage and year."""
    amount = F.col("valor_pago")
    probabilities = list(PAYMENT_QUANTILES.values())
    quantiles = F.percentile_approx(
        amount.cast("double"), probabilities, QUANTILE_ACCURACY
    )

    def get_quantile(index: int) -> Column:
        # The sketch stores doubles, so a very large amount can round outside the group's min/max.
        return clamp(
            quantiles[index].cast(MONEY_TOTAL), F.min(amount), F.max(amount)
        ).cast(MONEY)

    return (
        filter_paid_instalments(payments)
        .where(F.isnotnull("valor_pago"))
        .groupBy("etapa", F.year("dt_pagamento").alias("ano"))
        .agg(
            F.count("*").alias("pagamentos"),
            *(
                get_quantile(index).alias(name)
                for index, name in enumerate(PAYMENT_QUANTILES)
            ),
        )
    )


def run_approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of instalment amounts per stage and year."""
    return approx_payment_quantiles(read_table(spark, data_dir, "pagamentos"))


def sample_payments_for_audit(
    payments: DataFrame, interval: int = AUDIT_SAMPLING_INTERVAL
) -> DataFrame:
    """Select payments by systematic monetary-unit sampling over their running total.

    Payments are ordered by id, with a sampling point at the midpoint of every `interval` reais.
    The sample is deterministic and always includes payments of at least one interval.
    """

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function(
            "div", amount.cast("bigint") + interval // 2, F.lit(interval)
        )

    paid = filter_paid_instalments(payments).where(
        F.isnotnull("id_pagamento") & (F.col("valor_pago") > 0)
    )
    amounts = paid.groupBy("id_pagamento").agg(
        sum_money("valor_pago").alias("valor_pago")
    )
    amount = F.col("valor_pago")
    running_total = F.col("acumulado").cast(MONEY_TOTAL)
    point_count = count_points_up_to(running_total) - count_points_up_to(
        running_total - amount
    )
    return (
        OrderedGroups(paid, [], ["id_pagamento"])
        .running_total(amounts, amount, "acumulado")
        .select("id_pagamento", amount, running_total, point_count.alias("pontos"))
        .where(F.col("pontos") > 0)
    )


def run_payment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of payments, weighted by amount."""
    return sample_payments_for_audit(read_table(spark, data_dir, "pagamentos"))
