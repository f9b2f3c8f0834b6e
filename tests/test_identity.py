from collections import Counter

from casario.plans.identity import (
    run_beneficiary_identity_groups,
    run_linked_project_groups,
)
from tests.support import assert_same_rows, reference_connected_components, query_duckdb


def test_identity_groups_link_transitively_by_cpf_or_birth_date_and_name(
    spark, data_dir
):
    edges = query_duckdb(
        data_dir,
        """SELECT id_beneficiario, unnest([pessoa, born || ' ' || name])
        FROM registrations WHERE id_beneficiario IS NOT NULL""",
    )
    components = reference_connected_components(edges)
    assert max(map(len, components.values())) > 3

    assert_same_rows(
        run_beneficiary_identity_groups(spark, data_dir),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_linked_project_groups_match_connected_components(spark, data_dir):
    edges = query_duckdb(
        data_dir,
        """SELECT DISTINCT id_projeto, pessoa
        FROM registrations WHERE id_projeto IS NOT NULL AND pessoa IS NOT NULL""",
    )
    projects_per_person = Counter(person for _, person in edges)
    shared_counts = Counter(
        project for project, person in edges if projects_per_person[person] > 1
    )
    components = reference_connected_components(edges)

    assert_same_rows(
        run_linked_project_groups(spark, data_dir),
        [
            (node, min(components[node]), len(components[node]), count)
            for node, count in shared_counts.items()
        ],
    )
