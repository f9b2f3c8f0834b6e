"""Forecast monthly disbursements per state.

The model applies exponential smoothing to the amount paid per day, which adjusts for month length.
Errors are clipped to limit the effect of an outlier month on the level. Each state uses the
smoothing factor with the lowest one-month-ahead error on its own history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import to_month_index
from casario.functions.numbers import clamp, zero_if_null, safe_divide
from casario.models.evaluation import report_metrics
from casario.plans.payments import compute_monthly_totals
from casario.sources.storage import output_path, join_path, store
from casario.sources.tables import read_tables
from casario.vocabulary import EXTRACT_DATE

HOLDOUT_MONTHS = 3
FORECAST_MONTHS = 6

# A state's first months initialize its level; smoothing applies to all later months.
WARM_UP_MONTHS = 12
SMOOTHING_FACTORS = (0.1, 0.15, 0.2, 0.3, 0.4, 0.5)

# Level updates clip the error to this multiple of the history's median month-over-month change.
ERROR_CAP = 2.0


def forecast_disbursements(monthly: DataFrame, today: date) -> DataFrame:
    """Forecast six months per state from `compute_monthly_totals`, starting three months ago.

    Those three months are held out, and their actuals are returned as valor_real. valor_base, the
    mean of the preceding twelve months, is the baseline for evaluating the model.
    """
    # Months are indexed from the first holdout month, so the history has negative offsets.
    cutoff = F.add_months(F.lit(today.replace(day=1)), -HOLDOUT_MONTHS)
    month_offset = to_month_index(F.col("mes")) - to_month_index(cutoff)
    # Each state's list has at most one entry per calendar month.
    entries = F.collect_list(
        F.when(month_offset < HOLDOUT_MONTHS, F.struct(month_offset, "valor_pago"))
    )
    series = (
        monthly.dropna(subset="uf")
        .groupBy("uf")
        .agg(
            F.map_from_entries(entries).alias("serie"),
            F.min(month_offset).alias("primeiro"),
        )
        .where(F.col("primeiro") < 0)
    )

    def amount_paid(month: Column) -> Column:
        return zero_if_null(F.try_element_at("serie", month))

    def days_in_month(month: Column) -> Column:
        return F.dayofmonth(F.last_day(F.add_months(cutoff, month)))

    horizon = F.col("adiante")
    daily_rates = F.transform(
        _months(F.col("primeiro"), -1),
        lambda month: safe_divide(amount_paid(month), days_in_month(month)),
    )
    return (
        _with_smoothed_level(series.withColumn("historico", daily_rates))
        .withColumn("adiante", F.explode(_months(0, FORECAST_MONTHS - 1)))
        .select(
            "uf",
            F.add_months(cutoff, horizon).alias("mes"),
            F.when(horizon < HOLDOUT_MONTHS, amount_paid(horizon)).alias("valor_real"),
            _array_mean(F.transform(_months(-12, -1), amount_paid)).alias("valor_base"),
            (F.greatest("nivel", F.lit(0.0)) * days_in_month(horizon)).alias(
                "valor_previsto"
            ),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and the baseline over the holdout months."""
    actual = F.col("valor_real")
    return forecast.agg(
        F.count(actual).alias("linhas"),
        F.sum(F.abs(actual - F.col("valor_previsto"))).alias("erro"),
        F.sum(F.abs(actual - F.col("valor_base"))).alias("erro_base"),
    )


def run_disbursement_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Forecast each state's monthly payments, and report the error on three holdout months."""
    model_dir = output_path(spark, output_dir, "modelo_desembolso")
    monthly = compute_monthly_totals(
        *read_tables(spark, data_dir, "pagamentos", "projetos", "municipios")
    )
    forecast = store(
        forecast_disbursements(monthly, today), join_path(model_dir, "previsoes")
    )
    report_metrics(evaluate_forecast(forecast), model_dir)
    return forecast


def _with_smoothed_level(series: DataFrame) -> DataFrame:
    """Add `nivel`, the final level of the `historico` array under its best smoothing factor."""
    history, cap = F.col("historico"), F.col("limite")
    num_months = F.size(history)
    changes = F.zip_with(
        history, F.slice(history, 2, num_months), lambda a, b: F.abs(b - a)
    )
    nonzero_changes = F.sort_array(F.filter(changes, lambda change: change > 0))
    median_change = F.get(nonzero_changes, F.shiftright(F.size(nonzero_changes), 1))

    def make_accumulator(total_error: Column, level: Column) -> Column:
        return F.struct(total_error.alias("erro"), level.alias("nivel"))

    def smooth(factor: Column) -> Column:
        def update(acc: Column, value: Column) -> Column:
            error = value - acc["nivel"]
            level = acc["nivel"] + factor * clamp(error, -cap, cap)
            return make_accumulator(acc["erro"] + F.abs(error), level)

        initial = make_accumulator(
            F.lit(0.0), _array_mean(F.slice(history, 1, WARM_UP_MONTHS))
        )
        return F.aggregate(
            F.slice(history, WARM_UP_MONTHS + 1, num_months), initial, update
        )

    best_fit = F.array_min(F.transform(F.lit(list(SMOOTHING_FACTORS)), smooth))
    return series.withColumn("limite", ERROR_CAP * median_change).withColumn(
        "nivel", best_fit["nivel"]
    )


def _months(first: Column | int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last))


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(
        values
    )
