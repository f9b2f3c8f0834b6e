"""Check that sketch-based queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casario.plans.beneficiaries import run_approx_people_served
from casario.plans.identity import approx_frequent_cpfs, run_approx_frequent_cpfs
from casario.plans.payments import run_approx_payment_quantiles
from tests.support import append_rows, query_duckdb, collect_tuples


@pytest.fixture(params=["large_sample_dir", "untidy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_people_served_is_within_error_bounds(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT grouping(uf, programa), uf, programa, count(*), count(DISTINCT pessoa)
        FROM registrations
        LEFT JOIN known_projects USING (id_projeto)
        LEFT JOIN known_municipalities USING (id_municipio)
        WHERE pessoa IS NOT NULL GROUP BY CUBE (uf, programa)""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(run_approx_people_served(spark, data_dir))
    }

    assert len(estimates) == len(exact)
    for *group_key, row_count, distinct_people in exact:
        actual_row_count, estimate = estimates[tuple(group_key)]
        assert actual_row_count == row_count
        assert abs(estimate - distinct_people) <= max(2, 0.05 * distinct_people)


def test_approx_payment_quantiles_are_within_error_bounds(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT etapa, year(dt_pagamento), list(valor_pago ORDER BY valor_pago) FROM payments
        WHERE status_pagamento = 'Pago' AND valor_pago IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(run_approx_payment_quantiles(spark, data_dir))
    }

    assert len(estimates) == len(exact)
    for stage, year, amounts in exact:
        n, *quantiles = estimates[stage, year]
        assert n == len(amounts)
        assert amounts[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= amounts[-1]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(amounts, estimate) <= (q + 0.002) * n + 1
            assert bisect_right(amounts, estimate) >= (q - 0.002) * n - 1


def test_approx_payment_quantiles_handle_max_decimal_amount(spark, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    data_dir = append_rows(
        tmp_path, pagamentos=[{"status_pagamento": "Pago", "valor_pago": max_amount}]
    )

    assert collect_tuples(
        run_approx_payment_quantiles(spark, data_dir), "p50", "p99"
    ) == [(max_amount,) * 2]


def test_approx_frequent_cpfs_are_within_error_bounds(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT cpf, count(*), NOT flag_cpf_invalido
        FROM registrations WHERE cpf IS NOT NULL GROUP BY ALL""",
    )
    total_rows = sum(count for _, count, _ in exact)
    estimates = {
        row[0]: row[1:]
        for row in collect_tuples(run_approx_frequent_cpfs(spark, data_dir))
    }

    assert estimates
    for cpf, count, is_valid in exact:
        if cpf in estimates:
            assert count >= 0.0005 * total_rows
            assert estimates[cpf] == (
                pytest.approx(count, abs=0.0005 * total_rows),
                is_valid,
            )
        else:
            assert count <= 0.001 * total_rows


def test_approx_frequent_cpfs_near_thresholds_with_high_cardinality(spark):
    row_id = F.col("id")
    cpf = (
        F.when(row_id % 999 == 0, "just above")
        .when(row_id % 2003 == 1, "just below")
        .otherwise(row_id.cast("string"))
    )
    beneficiaries = spark.range(1_000_000, numPartitions=40).select(cpf.alias("cpf"))

    assert collect_tuples(approx_frequent_cpfs(beneficiaries)) == [
        ("just above", pytest.approx(1002, abs=500), False)
    ]
