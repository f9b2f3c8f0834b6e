"""Input table schemas. Names stay in Portuguese to match the programme's source records.

The source enforces no primary or foreign key constraints: any column may be null, ids may be
duplicated and foreign keys may be orphaned. Dates arrive as strings.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROJECT_FIELDS = dict(
    id_projeto=INTEGER,
    id_municipio=INTEGER,
    nome_projeto=TEXT,
    programa=TEXT,
    modalidade=TEXT,
    tipologia=TEXT,
    situacao=TEXT,
    unidades_previstas=INTEGER,
    unidades_entregues=INTEGER,
    valor_total=MONEY,
    valor_repassado=MONEY,
    dt_inicio=TEXT,
    dt_conclusao_prevista=TEXT,
    dt_conclusao_real=TEXT,
)

_PAYMENT_FIELDS = dict(
    id_pagamento=INTEGER,
    id_projeto=INTEGER,
    etapa=TEXT,
    valor_pago=MONEY,
    dt_pagamento=TEXT,
    status_pagamento=TEXT,
)

SCHEMAS = {
    "municipios": build_schema(
        id_municipio=INTEGER,
        nome_municipio=TEXT,
        uf=TEXT,
        populacao=INTEGER,
        idhm=DoubleType(),
        deficit_habitacional=INTEGER,
    ),
    "projetos": build_schema(**_PROJECT_FIELDS),
    "beneficiarios": build_schema(
        id_beneficiario=INTEGER,
        id_projeto=INTEGER,
        cpf=TEXT,
        sexo=TEXT,
        renda_mensal=MONEY,
        faixa_renda=TEXT,
        nome=TEXT,
        dt_nascimento=TEXT,
    ),
    "pagamentos": build_schema(**_PAYMENT_FIELDS),
    "projetos_revisoes": build_schema(
        id_revisao=INTEGER,
        operacao=TEXT,
        revisado_em=TIMESTAMP,
        recebido_em=TIMESTAMP,
        **_PROJECT_FIELDS
    ),
    "pagamentos_eventos": build_schema(
        id_evento=INTEGER,
        ocorrido_em=TIMESTAMP,
        recebido_em=TIMESTAMP,
        **_PAYMENT_FIELDS
    ),
    "remessas": build_schema(
        id_remessa=INTEGER,
        tabela=TEXT,
        codificacao=TEXT,
        recebido_em=TIMESTAMP,
        conteudo=BinaryType(),
    ),
}

# The four tables in the extract, and the subset that local offices also deliver as files.
EXTRACT_TABLES = ("municipios", "projetos", "beneficiarios", "pagamentos")
DELIVERED_TABLES = ("projetos", "beneficiarios", "pagamentos")

# Maps each child table to its parent table. The foreign key is the parent's id column.
PARENT_TABLES = {
    "projetos": "municipios",
    "beneficiarios": "projetos",
    "pagamentos": "projetos",
}

# String columns that cleaning parses into dates. Birth dates are kept as raw strings.
DATE_COLUMNS = (
    "dt_inicio",
    "dt_conclusao_prevista",
    "dt_conclusao_real",
    "dt_pagamento",
)

# Data types of the non-string columns that cleaning converts or adds.
CLEANED_TYPES: dict[str, DataType] = {
    **dict.fromkeys(DATE_COLUMNS, DateType()),
    "flag_inconsistencia": BOOLEAN,
    "flag_cpf_invalido": BOOLEAN,
    "flag_faixa_renda_inconsistente": BOOLEAN,
}

# Sort keys that define the order in which each change feed is applied, regardless of arrival order.
REVISION_ORDER = ("revisado_em", "id_revisao")
EVENT_ORDER = ("ocorrido_em", "id_evento")


def get_column_types(table: str) -> dict[str, DataType]:
    """Return the table's column names and data types in schema order."""
    return {field.name: field.dataType for field in SCHEMAS[table]}


def get_cleaned_column_types(table: str) -> dict[str, DataType]:
    """Return the table's column names and data types after date parsing, in schema order."""
    return {
        name: CLEANED_TYPES.get(name, data_type)
        for name, data_type in get_column_types(table).items()
    }


def get_id_column(table: str) -> str:
    """Return the name of the table's primary key column, which the source does not enforce."""
    return SCHEMAS[table].names[0]
