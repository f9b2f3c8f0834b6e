import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from casario.models.anomalies import run_payment_anomaly_scores
from casario.models.forecast import forecast_disbursements, run_disbursement_forecast
from casario.models.income import run_income_imputation
from casario.models.lateness import run_late_completion_model
from casario.models.segments import run_municipality_segments
from casario.models.unit_cost import run_unit_cost_regression
from casario.plans.history import run_completion_odds
from casario.plans.payments import run_monthly_disbursement
from tests.support import (
    append_rows,
    assert_same_rows,
    feed_timestamp,
    read_rows,
    query_duckdb,
    collect_tuples,
)


def quality(spark, model_dir) -> dict:
    return spark.read.parquet(str(model_dir / "qualidade")).first().asDict()


def test_completion_odds_match_fixed_point_iteration(spark, data_dir):
    states = query_duckdb(
        data_dir,
        """SELECT id_projeto, programa, situacao FROM revisions
        WHERE operacao <> 'D' AND id_projeto IS NOT NULL AND situacao IS NOT NULL
        ORDER BY id_projeto, revisado_em, id_revisao""",
    )
    transitions = defaultdict(Counter)
    for (project, programme, status), (next_project, _, next_status) in pairwise(
        states
    ):
        if project == next_project and status != next_status:
            transitions[programme, status][programme, next_status] += 1
            transitions.setdefault((programme, next_status), Counter())
    odds = {state: float(state[1] == "Concluído") for state in transitions}
    for _ in range(3000):
        for state, outgoing in transitions.items():
            if outgoing and state[1] not in ("Concluído", "Cancelado"):
                odds[state] = (
                    sum(odds[target] * n for target, n in outgoing.items())
                    / outgoing.total()
                )

    expected = [
        (*state, outgoing.total(), odds[state])
        for state, outgoing in transitions.items()
    ]
    assert_same_rows(run_completion_odds(spark, data_dir), expected)


def test_completion_odds_are_zero_for_statuses_in_closed_cycle(spark, tmp_path):
    histories = [
        ["A", "B", "A"],
        ["C", "A"],
        ["C", "Concluído"],
        ["D", "Cancelado", "Concluído"],
    ]
    project_statuses = [
        (project, status)
        for project, history in enumerate(histories)
        for status in history
    ]
    revisions = [
        {
            "id_revisao": n,
            "operacao": "U",
            "revisado_em": feed_timestamp(0),
            "id_projeto": p,
            "situacao": s,
        }
        for n, (p, s) in enumerate(project_statuses)
    ]
    odds = run_completion_odds(
        spark, append_rows(tmp_path, projetos_revisoes=revisions)
    )

    expected = {"A": 0, "B": 0, "C": 0.5, "D": 0, "Cancelado": 0, "Concluído": 1}
    assert dict(collect_tuples(odds, "situacao", "probabilidade")) == expected


def test_completion_odds_handle_high_cardinality_statuses(spark, tmp_path):
    outcomes = [
        "Concluído" if project % 4 else "Cancelado" for project in range(30_000)
    ]
    project_statuses = [
        (p, status)
        for p, outcome in enumerate(outcomes)
        for status in ("Start", f"label {p}", outcome)
    ]
    revisions = [
        {
            "id_revisao": n,
            "operacao": "U",
            "revisado_em": feed_timestamp(0),
            "id_projeto": p,
            "situacao": s,
        }
        for n, (p, s) in enumerate(project_statuses)
    ]
    odds = run_completion_odds(
        spark, append_rows(tmp_path, projetos_revisoes=revisions)
    )

    expected = {
        f"label {p}": float(outcome == "Concluído")
        for p, outcome in enumerate(outcomes)
    }
    expected |= {"Start": 0.75, "Concluído": 1, "Cancelado": 0}
    assert dict(collect_tuples(odds, "situacao", "probabilidade")) == expected


def test_unit_cost_regression_matches_least_squares(spark, data_dir):
    rows_by_band = query_duckdb(
        data_dir,
        """SELECT modalidade, list([
            ln(valor_total / unidades_previstas),
            1, idhm, ln(unidades_previstas), year(dt_inicio) - 2016
        ])
        FROM projects JOIN known_municipalities USING (id_municipio)
        WHERE modalidade IS NOT NULL AND valor_total > 0 AND unidades_previstas > 0
            AND dt_inicio IS NOT NULL AND idhm BETWEEN 0 AND 1
        GROUP BY modalidade HAVING count(*) >= 30""",
    )
    expected = []
    for band, rows in rows_by_band:
        target = np.array(rows)[:, 0]
        predictors = np.array(rows)[:, 1:]
        coefficients, (rss,), *_ = np.linalg.lstsq(predictors, target)
        expected.append(
            (band, len(rows), *coefficients, 1 - rss / len(rows) / target.var())
        )

    assert expected
    assert_same_rows(run_unit_cost_regression(spark, data_dir), expected)


def test_unit_cost_regression_is_null_for_collinear_features_or_constant_target(
    spark, tmp_path
):
    def make_project(band, municipality_id, year_offset, units, total_value):
        columns = (
            "modalidade",
            "id_municipio",
            "dt_inicio",
            "unidades_previstas",
            "valor_total",
        )
        return dict(
            zip(
                columns,
                (
                    band,
                    municipality_id,
                    f"{2016 + year_offset}-01-01",
                    units,
                    total_value,
                ),
            )
        )

    projects = [make_project("too few", n % 5, n % 3, n, 100 + n) for n in range(1, 30)]
    for n in range(1, 31):
        projects += [
            make_project("one year", n % 5, 4, n, 100 + n),
            make_project("year follows place", n % 5, n % 5, n, 100 + n),
            make_project("one price", n % 5, n % 3, n, round(1000.1 * n, 2)),
        ]
    municipalities = [{"id_municipio": n, "idhm": 0.5 + n / 10} for n in range(5)]

    assert_same_rows(
        run_unit_cost_regression(
            spark, append_rows(tmp_path, projetos=projects, municipios=municipalities)
        ),
        [
            (band, 30, *[None] * 5)
            for band in ("one year", "year follows place", "one price")
        ],
    )


def test_lateness_model_scores_every_known_project(spark, untidy_dir):
    scores = run_late_completion_model(spark, untidy_dir)

    expected = query_duckdb(
        untidy_dir,
        """SELECT
            id_projeto,
            if(situacao = 'Concluído', dt_conclusao_real > dt_conclusao_prevista, NULL) AS late,
            if(late IS NULL, 'sem_rotulo', if(id_projeto % 5 = 0, 'teste', 'treino'))
        FROM known_projects""",
    )
    assert_same_rows(scores.select("id_projeto", "atrasou", "conjunto"), expected)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(scores, "probabilidade")
    )


def test_lateness_model_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = run_late_completion_model(spark, sample_dir, str(tmp_path))
    holdout_rows = collect_tuples(
        scores.where("conjunto = 'teste'"), "atrasou", "probabilidade"
    )
    late, on_time = (
        [p for outcome, p in holdout_rows if outcome is label]
        for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(late, on_time)) + 1) / 2

    assert len(holdout_rows) >= 100 and auc >= 0.7
    assert quality(spark, tmp_path / "modelo_atraso")["area_roc"] == pytest.approx(
        auc, abs=0.002
    )

    projects = read_rows(sample_dir, "projetos")
    for project in projects:
        if (project["id_projeto"] or 1) % 5 == 0 and project["situacao"] == "Concluído":
            project["situacao"] = "hidden"
    masked_dir = append_rows(
        tmp_path, projetos=projects, municipios=read_rows(sample_dir, "municipios")
    )
    masked_scores = run_late_completion_model(spark, masked_dir)
    assert dict(
        collect_tuples(masked_scores, "id_projeto", "probabilidade")
    ) == pytest.approx(
        dict(collect_tuples(scores, "id_projeto", "probabilidade")), abs=1e-6
    )


def test_income_imputation_does_not_drop_or_duplicate_rows(spark, untidy_dir):
    predictions = run_income_imputation(spark, untidy_dir)

    expected = query_duckdb(
        untidy_dir,
        """SELECT
            id_beneficiario, id_projeto, if(renda_mensal IS NULL, 'imputado', 'teste'), renda_mensal
        FROM beneficiarios WHERE renda_mensal IS NULL OR id_beneficiario % 5 = 0""",
    )
    assert_same_rows(predictions.drop("renda_prevista", "faixa_prevista"), expected)
    for income, band in collect_tuples(predictions, "renda_prevista", "faixa_prevista"):
        assert income >= 0 and band == f"Faixa {1 + (income > 2640) + (income > 4400)}"


def test_income_imputation_beats_median_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    beneficiaries = read_rows(sample_dir, "beneficiarios")
    holdout_rows, train_rows = [], []
    for beneficiary in beneficiaries:
        if beneficiary["renda_mensal"] is not None:
            (
                train_rows
                if (beneficiary["id_beneficiario"] or 1) % 5
                else holdout_rows
            ).append(beneficiary)
    median_income = np.median(
        [float(beneficiary["renda_mensal"]) for beneficiary in train_rows]
    )

    predictions = run_income_imputation(spark, sample_dir, str(tmp_path))
    holdout_df = predictions.where("conjunto = 'teste'")
    actual, predicted = np.array(
        collect_tuples(holdout_df, "renda_mensal", "renda_prevista"), float
    ).T
    median_error = np.median(abs(actual - predicted))

    assert len(actual) >= 1000 and median_error <= 0.75 * np.median(
        abs(actual - median_income)
    )
    reported_error = quality(spark, tmp_path / "modelo_renda")["erro_mediano"]
    assert float(reported_error) == pytest.approx(median_error, rel=0.01)

    for beneficiary in holdout_rows:
        beneficiary["renda_mensal"] = 1
    parent_tables = {
        table: read_rows(sample_dir, table) for table in ("projetos", "municipios")
    }
    masked_predictions = run_income_imputation(
        spark, append_rows(tmp_path, beneficiarios=beneficiaries, **parent_tables)
    )
    assert_same_rows(
        masked_predictions.drop("renda_mensal"), predictions.drop("renda_mensal")
    )


def test_segments_are_compact_and_converged(spark, sample_dir):
    segments = run_municipality_segments(spark, sample_dir)

    expected = query_duckdb(
        sample_dir,
        """SELECT
            id_municipio, ln(populacao), idhm, deficit_habitacional / populacao,
            ln(1 + coalesce(sum(valor_total) FILTER (valor_total > 0), 0) / populacao)
        FROM known_municipalities LEFT JOIN projetos USING (id_municipio)
        WHERE populacao > 0 AND idhm BETWEEN 0 AND 1 AND deficit_habitacional IS NOT NULL
        GROUP BY id_municipio, populacao, idhm, deficit_habitacional""",
    )
    assert_same_rows(segments.drop("segmento"), expected)

    matrix = np.array(collect_tuples(segments.drop("id_municipio")))
    features = matrix[:, :4]
    labels = matrix[:, 4].astype(int)
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [standardized[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((standardized - centroids[labels]) ** 2).sum() <= 0.5 * (
        standardized**2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path, distinct):
    idhm_values = [0.5] * 200 + [0.501, 0.503, 0.9, 0.1][: distinct - 1]
    municipalities = [
        {"id_municipio": n, "populacao": 10, "deficit_habitacional": 1, "idhm": idhm}
        for n, idhm in enumerate(idhm_values)
    ]
    segments = run_municipality_segments(
        spark, append_rows(tmp_path, municipios=municipalities)
    )

    assert set(collect_tuples(segments, "segmento")) == {
        (segment,) for segment in range(distinct)
    }


def test_forecast_holdout_error_is_bounded_relative_to_baseline(
    spark, large_sample_dir, tmp_path
):
    monthly_rows = collect_tuples(
        run_monthly_disbursement(spark, large_sample_dir), "uf", "mes", "valor_pago"
    )
    monthly_totals = {(state, month): amount for state, month, amount in monthly_rows}
    expected = []
    for state in {
        state for state, month in monthly_totals if state and month < date(2026, 2, 1)
    }:
        trailing_months = [
            month
            for uf, month in monthly_totals
            if uf == state and "2025-02" < str(month) < "2026-02"
        ]
        baseline = (
            float(sum(monthly_totals[state, month] for month in trailing_months)) / 12
        )
        for month in (date(2026, month_number, 1) for month_number in range(2, 8)):
            actual = monthly_totals.get((state, month), 0) if month.month <= 4 else None
            expected.append((state, month, actual, baseline))

    forecast = run_disbursement_forecast(spark, large_sample_dir, str(tmp_path))

    assert_same_rows(forecast.drop("valor_previsto"), expected)
    assert all(
        0 <= amount < math.inf
        for (amount,) in collect_tuples(forecast, "valor_previsto")
    )
    actual, baseline, predicted = np.array(
        collect_tuples(forecast.dropna().drop("uf", "mes")), float
    ).T
    assert abs(actual - predicted).sum() <= 1.4 * abs(actual - baseline).sum()
    reported_error = quality(spark, tmp_path / "modelo_desembolso")["erro"]
    assert reported_error == pytest.approx(abs(actual - predicted).sum())


def test_forecast_tracks_level_shift_but_ignores_outliers_and_holdout_months(
    spark, tmp_path
):
    days = [date(2022, 1, 1) + timedelta(n) for n in range(1580)]
    amount_fns = {
        "steady": lambda day: 10**6 if day >= date(2026, 2, 1) else 100,
        "freak": lambda day: 10**6 if day == date(2026, 1, 15) else 100 + day.month % 2,
        "doubled": lambda day: 200 if day.year >= 2025 else 100,
        "refunds": lambda day: -100,
    }
    data_dir = append_rows(
        tmp_path,
        municipios=[
            {"id_municipio": n, "uf": state} for n, state in enumerate(amount_fns)
        ],
        projetos=[{"id_projeto": n, "id_municipio": n} for n in range(len(amount_fns))],
        pagamentos=[
            dict(
                id_projeto=n,
                dt_pagamento=str(day),
                valor_pago=amount_fn(day),
                status_pagamento="Pago",
            )
            for n, amount_fn in enumerate(amount_fns.values())
            for day in days
        ],
    )
    june_df = run_disbursement_forecast(spark, data_dir).where("mes = '2026-06-01'")

    expected = {"steady": 3000, "freak": 3000, "doubled": 6000, "refunds": 0}
    assert dict(collect_tuples(june_df, "uf", "valor_previsto")) == pytest.approx(
        expected, rel=0.02
    )


def test_forecast_trains_on_full_history_of_each_state(spark):
    months = [
        date(year, month, 1) for year in range(2020, 2027) for month in range(1, 13)
    ][:73]
    rows = [("long", month, 1000 + 100 * (month.month % 3)) for month in months]
    rows += [
        ("rich past", month, amount * (50 if month.year < 2022 else 1))
        for _, month, amount in rows
    ]
    rows += [("new", date(2026, 1, 1), 3100)]
    monthly_df = spark.createDataFrame(rows, "uf string, mes date, valor_pago long")

    june_df = forecast_disbursements(monthly_df, date(2026, 5, 1)).where(
        "mes = '2026-06-01'"
    )

    forecasts = dict(collect_tuples(june_df, "uf", "valor_previsto"))
    assert forecasts["rich past"] != forecasts["long"]
    assert forecasts["new"] == pytest.approx(3000)


def test_null_or_non_positive_amount_is_scored_once_with_specific_reason(
    spark, tmp_path
):
    amounts = [None] * 20 + [0, -5] + [100] * 978
    payments = [
        {"id_pagamento": n, "id_projeto": n, "etapa": "a", "valor_pago": amount}
        for n, amount in enumerate(amounts)
    ]
    projects = [{"id_projeto": n, "valor_total": 500} for n in range(len(amounts))]
    data_dir = append_rows(tmp_path, pagamentos=payments, projetos=projects)

    scores = run_payment_anomaly_scores(spark, data_dir).where(
        "id_pagamento BETWEEN 19 AND 21"
    )

    expected = [("valor_ausente", math.sqrt(-2 * math.log(0.02)))]
    expected += [("valor_nao_positivo", math.sqrt(-2 * math.log(0.002)))] * 2
    assert_same_rows(collect_tuples(scores, "motivo", "pontuacao"), expected)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng = random.Random(0)
    schedule = {"dt_inicio": "2020-01-01", "dt_conclusao_prevista": "2022-01-01"}
    project_values = [rng.choice([10**5, 10**6, 10**8]) for _ in range(200)]
    payments = [
        {
            "id_pagamento": 4 * project_id + stage,
            "id_projeto": project_id,
            "etapa": f"etapa {stage}",
            "valor_pago": round(value * (stage + 1) / 10 * rng.uniform(0.8, 1.2), 2),
            "dt_pagamento": str(
                date(2020, 3, 1) + timedelta(180 * stage + rng.randrange(60))
            ),
        }
        for project_id, value in enumerate(project_values)
        for stage in range(4)
    ]
    payments[5]["valor_pago"] = round(100 * payments[5]["valor_pago"], 2)
    payments[50]["dt_pagamento"] = "2015-01-01"
    projects = [
        dict(schedule, id_projeto=n, valor_total=value)
        for n, value in enumerate(project_values)
    ]

    scores = run_payment_anomaly_scores(
        spark, append_rows(tmp_path, pagamentos=payments, projetos=projects)
    )

    reasons = dict(
        collect_tuples(scores.where("posicao <= 2"), "id_pagamento", "motivo")
    )
    assert reasons.keys() == {5, 50}
    assert reasons[5].startswith("valor") and reasons[50] == "momento"
    assert scores.where("posicao IS NOT NULL").count() <= 5


def test_every_payment_is_scored_and_ranks_are_in_descending_score_order(
    spark, data_dir
):
    scores = run_payment_anomaly_scores(spark, data_dir)

    payments = query_duckdb(data_dir, "SELECT * FROM payments")
    assert_same_rows(scores.drop("pontuacao", "motivo", "posicao"), payments)
    assert all(
        0 <= score < math.inf for (score,) in collect_tuples(scores, "pontuacao")
    )
    ranked_scores = collect_tuples(
        scores.dropna(subset="posicao").orderBy("posicao"), "pontuacao"
    )
    assert ranked_scores == sorted(ranked_scores, reverse=True)
