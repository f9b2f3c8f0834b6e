import csv
import io
import random
from decimal import Decimal

import pytest

from casario.errors import InputError
from casario.schema import SCHEMAS, get_column_types
from casario.sources.csv import read_raw_csv, read_written_csv, write_csv
from casario.sources.tables import read_table
from tests.support import assert_same_rows, make_df, override_spark_conf, collect_tuples


def read_projects(spark, path, content: bytes, **options):
    path.write_bytes(content)
    return read_raw_csv(spark, str(path), get_column_types("projetos"), **options)


@pytest.fixture(params=["whole", "in blocks"])
def any_file_size(request, spark):
    """Run a test twice: with files read whole, and split into blocks as large files are."""
    conf = (
        {"spark.sql.files.maxPartitionBytes": "24"}
        if request.param == "in blocks"
        else {}
    )
    with override_spark_conf(spark, conf):
        yield


@pytest.mark.usefixtures("any_file_size")
@pytest.mark.parametrize(
    "encoding, charset",
    [("utf-8", "UTF-8"), ("utf-8-sig", "utf8"), ("latin1", "latin1")],
)
def test_matches_columns_by_normalized_name_in_any_charset(
    spark, tmp_path, encoding, charset
):
    text = '"SITUACAO", Valor Total ,Obs. Técnica,Id Projeto\r\n'
    text += 'Concluído,1.005,"a ""b"", c\\",12.0\r\n'
    df = read_projects(
        spark, tmp_path / "p.csv", text.encode(encoding), charset=charset
    )

    assert df.columns == ["situacao", "valor_total", "obs._técnica", "id_projeto"]
    assert collect_tuples(df) == [("Concluído", Decimal("1.01"), 'a "b", c\\', 12)]


@pytest.mark.parametrize("charset", ["cp037", "no-such-charset"])
def test_rejects_unsupported_charset(spark, tmp_path, charset):
    with pytest.raises(InputError, match=f"Cannot read {charset}"):
        read_projects(spark, tmp_path / "p.csv", b"id_projeto\n", charset=charset)


@pytest.mark.usefixtures("any_file_size")
def test_handles_mixed_line_endings_and_preserves_quoted_newlines(spark, tmp_path):
    text = b'\nid_projeto,situacao\r\n1,Pago\n2,Pago\r\n   \n\r\n3,"a\r\n\n  \nb"\r\n'
    text += b'4,5" pipe\r5,"\r"\n6,"x\ny"'
    df = read_projects(spark, tmp_path / "p.csv", text)

    expected = ["Pago", "Pago", "a\r\n\n  \nb", '5" pipe', "\r", "x\ny"]
    assert_same_rows(df, list(enumerate(expected, 1)))


def test_reads_multiline_csv_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    fragments = ["é", '"', '""', ",", "\n", "\r\n", '\n7,"', '",x\n', " "]
    records = [
        (n, "x" + "".join(rng.choices(fragments, k=n % 9)), "y") for n in range(600)
    ]
    records[300] = (300, "longer than a block\n" * 200, "y")
    for record in [("id_projeto", "nome_projeto", "programa"), *records]:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(record)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }

    with override_spark_conf(spark, small_partition_conf):
        content = buffer.getvalue().encode("latin1")
        df = read_projects(spark, tmp_path / "p.csv", content, charset="latin1")

    assert len(df.inputFiles()) > 10
    assert_same_rows(df, records)


@pytest.mark.usefixtures("any_file_size")
@pytest.mark.parametrize(
    "record, message",
    [
        (
            "1,Sao Jose, do Norte,RS",
            "1 record.* more fields than its header.*do Norte,RS",
        ),
        (
            '1,"over several\nlines and blocks\nof the file",RS,',
            "more fields than its header",
        ),
        ('1,"Sao Jose,RS', "never closed"),
    ],
)
def test_rejects_malformed_record_that_would_lose_data(
    spark, tmp_path, record, message
):
    with pytest.raises(InputError, match=message):
        read_projects(
            spark, tmp_path / "p.csv", f"id,nome,uf\n{record}\n2,B,SC\n".encode()
        )


@pytest.mark.usefixtures("any_file_size")
def test_null_markers_and_invalid_numbers_become_null(spark, tmp_path):
    lines = [
        "id_projeto,valor_total,programa",
        'NA,NaN,"None"',
        "12.5,R$ 3,na",
        '"",1e3, NA',
        "7",
    ]
    lines += [".0", "."]
    df = read_projects(spark, tmp_path / "p.csv", "\n".join(lines).encode())

    expected = [
        (None, None, None),
        (None, None, "na"),
        (None, 1000, " NA"),
        (7, None, None),
    ]
    assert_same_rows(df, [*expected, (0, None, None), (None, None, None)])


def test_adds_suffix_to_duplicate_column_names_after_the_first(spark, tmp_path):
    df = read_projects(
        spark, tmp_path / "p.csv", b"id_projeto,ID_PROJETO,id projeto\n1,2,3\n"
    )

    assert df.columns == ["id_projeto", "id_projeto_2", "id_projeto_3"]
    assert collect_tuples(df) == [(1, "2", "3")]


def test_rejects_directory_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id_projeto,id_municipio\n1,2\n")
    (tmp_path / "b.csv").write_text("id_municipio,id_projeto\n2,1\n")

    with pytest.raises(InputError, match="header does not conform"):
        read_raw_csv(spark, str(tmp_path), get_column_types("projetos")).collect()


def test_reads_csv_table_with_declared_schema(spark, tmp_path):
    (tmp_path / "municipios.csv").write_text("UF,outra,id_municipio\nAA,x,3\n")
    df = read_table(spark, str(tmp_path), "municipios")

    assert df.schema == SCHEMAS["municipios"]
    assert collect_tuples(df) == [(3, None, "AA", None, None, None)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "São",
        " a ",
        "",
        None,
        "NA",
        '"',
        'a\\"b',
        "a\\",
        "#a",
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    rows = [
        {"nome_municipio": text, "uf": text, "idhm": 1e-7 / 3} for text in texts
    ] + [{}]
    original_df = make_df(spark, "municipios", rows)
    path = str(tmp_path / "out")

    assert_same_rows(write_csv(original_df, path), original_df)
    assert_same_rows(
        read_written_csv(spark, path, get_column_types("municipios")), original_df
    )
