"""Entity resolution for beneficiaries: duplicate registrations and placeholder CPFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.people import (
    parse_birth_date,
    normalize_name,
    is_well_formed_cpf,
    person_key_to_cpf,
    cpf_to_person_key,
)
from casario.operators.columns import with_column_drop_nulls
from casario.operators.components import connected_components, build_star_edges
from casario.operators.typos import find_one_edit_pairs
from casario.sources.storage import materialize
from casario.sources.tables import read_table

# A sketch of this size overcounts by less than 0.025% of the rows. Reporting estimates above
# 0.075% therefore finds every value on 0.1% of the rows and none on less than 0.05%.
SKETCH_MAX_ITEMS = 10_000
MIN_FREQUENT_SHARE = 0.00075

# Sketches are merged in this many groups first, so that no task has to merge them all.
SKETCH_MERGE_GROUPS = 256


def find_multi_project_people(beneficiaries: DataFrame) -> DataFrame:
    """Find people, identified by CPF (taxpayer number), registered in two or more projects."""
    return (
        _get_valid_registrations(beneficiaries)
        .groupBy("pessoa")
        .agg(
            F.count("*").alias("registros"),
            F.count_distinct("id_projeto").alias("projetos"),
            F.min("id_projeto").alias("primeiro_projeto"),
            F.min("renda_mensal").alias("renda_minima"),
            F.max("renda_mensal").alias("renda_maxima"),
        )
        .where(F.col("projetos") > 1)
        .withColumn("pessoa", person_key_to_cpf(F.col("pessoa")))
    )


def run_multi_project_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who may be receiving more than one housing unit."""
    return find_multi_project_people(read_table(spark, data_dir, "beneficiarios"))


def find_similar_beneficiaries(beneficiaries: DataFrame) -> DataFrame:
    """Find pairs of names at edit distance 1 that share a birth date, with their row counts."""
    with_birth_date = with_column_drop_nulls(
        beneficiaries, "dt_nascimento", parse_birth_date(F.col("dt_nascimento"))
    )
    normalized = with_column_drop_nulls(
        with_birth_date, "nome", normalize_name(F.col("nome"))
    )
    name_counts = materialize(normalized.groupBy("dt_nascimento", "nome").count())
    return find_one_edit_pairs(name_counts, "dt_nascimento", "nome").select(
        F.col("a.dt_nascimento"),
        F.col("a.nome").alias("nome_a"),
        F.col("b.nome").alias("nome_b"),
        F.col("a.count").alias("registros_a"),
        F.col("b.count").alias("registros_b"),
    )


def run_similar_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations under a misspelt name."""
    return find_similar_beneficiaries(read_table(spark, data_dir, "beneficiarios"))


def resolve_beneficiary_identities(beneficiaries: DataFrame) -> DataFrame:
    """Assign each beneficiary id to the group of ids that belong to the same person.

    Ids match on CPF or on name and birth date, and matches are transitive.
    """
    name = normalize_name(F.col("nome"))
    birth_date = parse_birth_date(F.col("dt_nascimento"))
    with_id = beneficiaries.where(F.isnotnull("id_beneficiario"))
    cpf_key = cpf_to_person_key(F.col("cpf")).cast("string")
    birth_name_key = F.when(birth_date.isNotNull(), F.concat("dt_nascimento", name))
    match_keys = with_id.withColumn(
        "pista", F.explode(F.array(cpf_key, birth_name_key))
    )
    edges = build_star_edges(match_keys, "id_beneficiario", "pista").select(
        "id_beneficiario", "hub"
    )
    components = connected_components(edges).withColumnRenamed(
        "node", "id_beneficiario"
    )
    return (
        with_id.select("id_beneficiario")
        .distinct()
        .join(components, "id_beneficiario", "left")
        .select(
            "id_beneficiario",
            F.coalesce("component", "id_beneficiario").alias("id_grupo"),
            F.coalesce("size", F.lit(1)).alias("tamanho"),
        )
    )


def run_beneficiary_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the registrations that belong to the same person."""
    return resolve_beneficiary_identities(read_table(spark, data_dir, "beneficiarios"))


def group_linked_projects(beneficiaries: DataFrame) -> DataFrame:
    """Group projects that share a beneficiary into connected components."""
    registrations = _get_valid_registrations(beneficiaries).select(
        "pessoa", "id_projeto"
    )
    edges = materialize(
        build_star_edges(registrations, "id_projeto", "pessoa").distinct()
    )
    shared_people_counts = edges.groupBy(F.col("id_projeto").alias("node")).count()
    return (
        connected_components(edges.select("id_projeto", "hub"))
        .join(shared_people_counts, "node")
        .select(
            F.col("node").alias("id_projeto"),
            F.col("component").alias("id_grupo"),
            F.col("size").alias("tamanho"),
            F.col("count").alias("pessoas_compartilhadas"),
        )
    )


def run_linked_project_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of projects with beneficiaries in common, to be audited together."""
    return group_linked_projects(read_table(spark, data_dir, "beneficiarios"))


def approx_frequent_cpfs(beneficiaries: DataFrame) -> DataFrame:
    """Find `cpf` values that occur in about 0.1% of rows or more, with estimated row counts.

    A single-pass frequent-items sketch avoids shuffling every distinct CPF.
    """
    top_k = int(2 / MIN_FREQUENT_SHARE)
    return (
        beneficiaries.where(F.isnotnull("cpf"))
        .select("cpf", (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("grupo"))
        .groupBy("grupo")
        .agg(
            F.expr(f"approx_top_k_accumulate(cpf, {SKETCH_MAX_ITEMS})").alias("esboco"),
            F.count("*").alias("linhas"),
        )
        # Grouping by a constant returns no rows for empty input, where a global merge would fail.
        .groupBy(F.lit("todos"))
        .agg(
            F.expr(f"approx_top_k_combine(esboco, {SKETCH_MAX_ITEMS})").alias("esboco"),
            F.sum("linhas").alias("linhas"),
        )
        .select("linhas", F.inline(F.expr(f"approx_top_k_estimate(esboco, {top_k})")))
        .where(F.col("count") > F.col("linhas") * MIN_FREQUENT_SHARE)
        .select(
            F.col("item").alias("cpf"),
            F.col("count").alias("registros"),
            is_well_formed_cpf(F.col("item")).alias("formato_valido"),
        )
    )


def run_approx_frequent_cpfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder CPFs by their frequency."""
    return approx_frequent_cpfs(read_table(spark, data_dir, "beneficiarios"))


def _get_valid_registrations(beneficiaries: DataFrame) -> DataFrame:
    """Return rows with both a project id and a person key, adding the key as `pessoa`."""
    with_project_id = beneficiaries.where(F.isnotnull("id_projeto"))
    return with_column_drop_nulls(
        with_project_id, "pessoa", cpf_to_person_key(F.col("cpf"))
    )
